"""Committed tables and the month-end close: reruns, and stops between any two writes."""

import pytest

from liquida.plans import closing, errors
from liquida.sources.commits import Change, CommittedTables
from liquida.sources.tables import Tables


def counts(tables):
    return {r.tabla: (r.filas, r.monto) for r in closing.control_totals(tables).collect()}


def test_a_second_close_adds_only_duplicate_errors(spark, odd, scratch, monkeypatch):
    t = Tables(spark, odd)
    tables = closing.close_month(t, scratch)
    first = counts(tables)

    def stops(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(Change, "commit", stops)
        with pytest.raises(KeyboardInterrupt):
            closing.close_month(t, scratch)
    assert counts(tables) == first

    closing.close_month(t, scratch)
    second = counts(tables)
    rows, amount = first.pop("member_report_errors")
    assert second.pop("member_report_errors") == (rows + t.socio.count(), amount)
    assert second == first
    stored = tables.read("member_report_errors", "id_error bigint, rutina string, usuario string, registrado_en timestamp")
    assert sorted(r.id_error for r in stored.collect()) == list(range(1, stored.count() + 1))
    assert stored.where("rutina IS NULL OR usuario IS NULL OR registrado_en IS NULL").isEmpty()


def test_a_change_is_seen_whole_or_not_at_all(spark, scratch):
    tables, rows = CommittedTables(spark, scratch), lambda *n: spark.createDataFrame([(i,) for i in n], "n int")
    seen = lambda: [sorted(r.n for r in tables.read(name, "n int").collect()) for name in ("a", "b")]
    assert seen() == [[], []]
    for steps in range(4):  # stop after each write in turn
        change = tables.change()
        for write in [lambda: change.replace("a", rows(steps), "05"), lambda: change.append("b", rows(steps)), change.commit][:steps]:
            write()
        assert seen() == ([[], []] if steps < 3 else [[3], [3]])
    change = tables.change()
    change.replace("a", rows(), "05")
    change.append("a", rows(7), "06")
    change.append("b", rows(8))
    change.commit()
    assert seen() == [[7], [3, 8]] and tables.read("a", "n int", "05").isEmpty()


def test_the_journal_goes_on_over_runs_and_skips_repeated_ones(spark, odd, scratch):
    faults = errors.faults_of_all_months(Tables(spark, odd)).cache()
    journal = CommittedTables(spark, scratch)
    early = "substring(periodo, 4, 4) < '2024'"
    for part in (faults.where(early), faults.where(early), faults):
        errors.journal_errors(part, journal, user="ana")
    whole = CommittedTables(spark, f"{scratch}/whole")
    errors.journal_errors(faults, whole)
    shown = lambda tables: sorted(map(tuple, tables.read("errores", errors.JOURNAL).drop("usuario", "registrado").collect()))
    assert shown(journal) == shown(whole) and len(shown(whole)) == faults.count()
    assert {r.usuario for r in journal.read("errores", errors.JOURNAL).collect()} == {"ana"}
