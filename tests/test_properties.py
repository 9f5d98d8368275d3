"""Properties over generated inputs: lookups keep row counts, inserts split the input exactly,
numbering does not depend on how the input is partitioned, both band lookups agree."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from liquida.operators import lookups
from liquida.operators.lookups import band_lookup, key_lookup
from liquida.operators.quality import insert_or_reject
from liquida.operators.sequence import assign_sequence
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.integers(0, 6))


@SETTINGS
@given(left=st.lists(keys, max_size=30), dim=st.lists(st.tuples(keys, st.integers(0, 9)), max_size=15))
def test_key_lookup_never_changes_the_row_count(spark, left, dim):
    df = spark.createDataFrame([(k,) for k in left], "k bigint")
    d = spark.createDataFrame(dim, "k bigint, v int")
    out = key_lookup(df, d, "k", "k", {"v": F.first("v")}, "n").collect()
    assert len(out) == len(left)
    counts = Counter(k for k, _ in dim if k is not None)
    assert sorted((r.k is None, r.k or 0, r.n) for r in out) == sorted(
        (k is None, k or 0, counts.get(k, 0) if k is not None else 0) for k in left)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 3), st.one_of(st.none(), st.integers(0, 2))), max_size=40))
def test_insert_or_reject_splits_the_input(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, t int, v int")
    accepted, rejected = insert_or_reject(df, ["k"], ["t", "v"])
    acc, rej = [tuple(r) for r in accepted.collect()], [tuple(r) for r in rejected.collect()]
    assert Counter(acc) + Counter(rej) == Counter(rows)
    assert len(acc) == len({k for k, _, _ in rows})
    for k, t, v in acc:
        assert (t, -1 if v is None else v) == min((t2, -1 if v2 is None else v2) for k2, t2, v2 in rows if k2 == k)


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000), unique=True, max_size=60), parts=st.integers(1, 6))
def test_numbering_does_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(parts)
    got = sorted((r.pos, r.v) for r in assign_sequence(df, ["v"], "pos", partitions=parts).collect())
    assert got == list(enumerate(sorted(values), start=1))


bands = st.lists(st.tuples(st.integers(0, 50), st.integers(0, 20)), min_size=1, max_size=8)


@SETTINGS
@given(spec=bands, xs=st.lists(st.one_of(st.none(), st.integers(-5, 80)), max_size=20))
def test_inline_and_bucketed_band_lookups_agree(spark, monkeypatch_module, spec, xs):
    rows = [(Decimal(lo), Decimal(lo + width), f"b{i}") for i, (lo, width) in enumerate(spec)]
    b = spark.createDataFrame(rows, "minimo decimal(18,2), maximo decimal(18,2), etiqueta string")
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id int, x bigint")

    def run():
        out = band_lookup(df, "x", b, ["etiqueta"], "n")
        return sorted((r.id, r.n, r.etiqueta) for r in out.collect())

    inline = run()
    monkeypatch_module.setattr(lookups, "INLINE_BANDS", 0)
    try:
        bucketed = run()
    finally:
        monkeypatch_module.undo()
    assert inline == bucketed
    for i, x in enumerate(xs):
        matches = [r for r in rows if x is not None and r[0] <= x <= r[1]]
        assert inline[i][1] == len(matches)


def test_large_copy_groups_are_expanded_in_chunks(spark):
    from liquida.operators.dedup import repeat_rows
    df = spark.createDataFrame([("hot", 2500), ("cold", 3), ("none", 0)], "k string, n bigint")
    out = repeat_rows(df, "n", chunk=1000)
    assert dict(Counter(r.k for r in out.collect())) == {"hot": 2500, "cold": 3}
    assert out.rdd.getNumPartitions() > 1
