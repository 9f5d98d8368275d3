"""Credit state, daily caps and the day-by-day replay against plain Python replays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from liquida.functions.expressions import start_of_day
from liquida.plans import credit
from liquida.session import run_dir
from liquida.sources.tables import Tables
from tests.oracle import assert_same_rows
from tests.tables import write_tables


def replay(data_dir: str, cuts: set | None = None) -> dict:
    """Apply the feed one change at a time and cap after each day, as the rule states; note the ``cuts``."""
    ch = pd.read_parquet(f"{data_dir}/cambio_credito.parquet").drop_duplicates("seq").sort_values("seq")
    state: dict = {}
    for date, day in ch.groupby(ch.cambiado.dt.date, sort=True):
        touched = set()
        for r in day.itertuples():
            if r.op == "D":
                state.pop(r.id_cliente, None)
                touched.discard(r.id_cliente)
            else:
                image = r.despues or {}
                state[r.id_cliente] = (image.get("nombre"), image.get("limite_credito"))
                touched.add(r.id_cliente)
        positive = [v for _, v in state.values() if v is not None and v > 0]
        if positive:
            cap = 5 * min(positive)
            for c in touched:
                if c in state and state[c][1] is not None and state[c][1] > cap:
                    if cuts is not None:
                        cuts.add((date, c, state[c][1], cap))
                    state[c] = (state[c][0], cap)
    return {k: (n, None if v is None else Decimal(v).quantize(Decimal("0.01"))) for k, (n, v) in state.items()}


def test_replay_matches_one_change_at_a_time(spark, sf001):
    got = {r.id_cliente: (r.nombre, r.limite_credito) for r in credit.credit_cap_replay(spark, sf001).collect()}
    assert got == replay(sf001)


def test_replay_on_odd_tables(spark, odd):
    got = {r.id_cliente: (r.nombre, r.limite_credito) for r in credit.credit_cap_replay(spark, odd).collect()}
    assert got == replay(odd)


def _change(seq, op, cid, when, before, after):
    image = (lambda v: None if v is None else (cid, f"c{cid}", v))
    return (seq, op, cid, when, when, image(before), image(after))


def test_daily_cap_example(spark, scratch):
    # limits 0, 100 and 900 stored, then a fourth customer inserted at 12000: capped at 5 x 100
    d1, d2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)
    feed = [_change(1, "I", 1, d1, None, Decimal(0)), _change(2, "I", 2, d1, None, Decimal(100)),
            _change(3, "I", 3, d1, None, Decimal(900)), _change(4, "I", 4, d2, None, Decimal(12000)),
            _change(4, "I", 4, d2, None, Decimal(12000))]
    write_tables(spark, scratch, {"cambio_credito": feed})
    rows = [tuple(r) for r in credit.credit_cap_batch(spark, scratch).collect()]
    assert rows == [(4, Decimal("500.00"), True)]
    # replayed day by day, customer 3 is itself inserted on the first day and capped then
    final = {r.id_cliente: r.limite_credito for r in credit.credit_cap_replay(spark, scratch).collect()}
    assert final == {1: Decimal(0), 2: Decimal(100), 3: Decimal(500), 4: Decimal(500)}
    assert final == {k: v for k, (_, v) in replay(scratch).items()}


def test_state_table_merges_batches_idempotently_in_any_order(spark, sf001):
    changes = credit.unique_changes(credit.Tables(spark, sf001).cambio_credito)
    table = credit.CreditStateTable(spark, run_dir(spark, "credit_state_test"))
    late, early = changes.where("seq % 3 = 0"), changes.where("seq % 3 <> 0")
    table.merge(late, 0)
    table.merge(early, 1)
    table.merge(early, 1)  # the same batch replayed after a restart
    expected = credit.credit_state_merge(spark, sf001)
    assert sorted(map(tuple, table.current().collect())) == sorted(map(tuple, expected.collect()))
    assert table.last_seq() == changes.agg({"seq": "max"}).first()[0]


def test_daily_cuts(spark, test_data_dir):
    for size in ("sf0.01", "odd"):
        expected: set = set()
        replay(f"{test_data_dir}/{size}", expected)
        got = [tuple(r) for r in credit.credit_cap_daily(spark, f"{test_data_dir}/{size}").collect()]
        assert len(got) == len(expected) and set(got) == expected and got


def test_days_run_from_stored_state_equal_a_replay_of_everything(spark, sf001, scratch):
    changes = Tables(spark, sf001).cambio_credito
    days = [r[0] for r in changes.select(F.to_date("cambiado")).distinct().sort("to_date(cambiado)").collect()][-3:]
    caps = credit.DailyCaps(spark, scratch)
    caps.backfill(changes.where(F.col("cambiado") < start_of_day(days[0])))
    before = caps.state().collect()
    for day in (days[0], days[1], days[0], days[1], days[2]):  # one that was run already changes nothing
        caps.run_day(changes, day)
    expected: set = set()
    final = replay(sf001, expected)
    assert {tuple(r) for r in caps.cuts().collect()} == expected and caps.cuts().count() == len(expected)
    assert {r.id_cliente: (r.nombre, r.limite_credito) for r in caps.state().collect()} == final
    assert sorted(caps.state(days[0] - dt.timedelta(days=1)).collect()) == sorted(before)


def test_the_first_day_needs_no_stored_state(spark, scratch):
    day = dt.datetime(2024, 1, 1, 9)
    write_tables(spark, scratch, {"cambio_credito": [_change(1, "I", 1, day, None, Decimal(10)), _change(2, "I", 2, day, None, Decimal(90)),
                                                     _change(3, "I", 3, day, None, None)]})
    assert [tuple(r) for r in credit.credit_cap_daily(spark, scratch).collect()] == [(day.date(), 2, Decimal(90), Decimal(50))]


def test_a_busy_customers_history_is_joined_at_the_borders(spark, test_data_dir):
    for size in ("sf0.01", "odd"):
        changes = Tables(spark, f"{test_data_dir}/{size}").cambio_credito
        one = changes.withColumn("id_cliente", F.col("id_cliente") % 3)  # few customers with long histories
        whole = credit.limit_history(one).collect()
        for piece in (1, 7):
            assert_same_rows(credit.limit_history(one, piece).collect(), whole)


def test_open_limits_are_the_current_state(spark, odd):
    current = credit.credit_state_merge(spark, odd).select("id_cliente", "limite_credito")
    assert_same_rows(credit.credit_limit_history(spark, odd).where("hasta IS NULL").select(current.columns).collect(), current.collect())
