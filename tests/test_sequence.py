import random

from liquida.operators.sequence import assign_sequence


def test_numbers_are_gap_free_in_key_order(spark):
    rng = random.Random(7)
    keys = rng.sample(range(100000), 2000)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k bigint, v string").repartition(7)
    out = assign_sequence(df, ["k"], "pos", start=100, step=10, partitions=5).collect()
    got = sorted((r.pos, r.k) for r in out)
    assert got == [(100 + 10 * i, k) for i, k in enumerate(sorted(keys))]


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "k bigint")
    assert assign_sequence(df, ["k"], "pos").count() == 0
