"""URL rules against SQL, the character models against a plain computation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liquida.llm.url_filter import N, PAGE_RULES_SQL, judge, likelihood_ratios, page_verdicts
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_same_as_sql(spark, test_data_dir, folder):
    path = f"{test_data_dir}/{folder}"
    rows = page_verdicts(spark, path).collect()
    assert_same_rows([r[:4] for r in rows], duckdb_rows(path, PAGE_RULES_SQL))
    assert all(r.verdict == ("block" if r.rule in ("net/", "example.com/de/") else "allow") for r in rows if r.rule)
    assert {r.verdict for r in rows} == {"allow", "block"}


def test_odd_urls(spark):
    urls = ["http://A.Example.NET/en/x", "http://example.net/EN/", "https://net", "ftp://net?/en/", "http://notexample.com/de/",
            "x://a.example.com/de/#y", None, "", "no-scheme/fr/", "http://Ünï.org/fr/\n?q", "a://b://c", "http://x.org/fr/" + "z" * 50_000]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS codes", "3 AS rule")
    rows = [r[1:4] for r in sorted(judge(df).collect())]
    assert rows[:11] == [("a.example.net", "/en/x", "example.net/en/"), ("example.net", "/EN/", "net/"), ("net", "", None), ("net", "", None),
                         ("notexample.com", "/de/", None), ("a.example.com", "/de/", "example.com/de/"), ("", "", None), ("", "", None),
                         ("", "", None), ("Ünï.org", "/fr/\n", "org/fr/"), ("b:", "//c", None)]
    assert judge(df.limit(0)).count() == 0 and {r.verdict for r in judge(df.where("page_id > 5 and page_id < 9")).collect()} == {"allow"}


def test_probabilities(spark):
    made_up = [([1, 2, 1, 2, 3], True), ([1, 2, 2], True), ([3, 3, 1], False)]
    ratios = {r.run: r.ratio for r in likelihood_ratios(spark.createDataFrame(made_up, "codes array<int>, accepted boolean")).collect()}
    assert len(ratios) == N ** 3

    def p(run, accepted):
        seen = Counter(tuple(c[i:i + 3]) for codes, a in made_up if a == accepted for c in [[0, 0, *codes]] for i in range(len(codes)))
        value = 1 / N
        for order in (1, 2, 3):
            tails = Counter()
            for s, n in seen.items():
                tails[s[3 - order:]] += n
            after = {t: n for t, n in tails.items() if t[:-1] == run[3 - order:2]}
            if after:
                value = (after.get(run[3 - order:], 0) + len(after) * value) / (sum(after.values()) + len(after))
        return value

    for run in [(0, 0, 1), (1, 2, 1), (1, 2, 9), (5, 6, 7), (3, 3, 1), (2, 2, 2)]:
        assert math.isclose(ratios[run[0] * N * N + run[1] * N + run[2]], math.log(p(run, True) / p(run, False)), abs_tol=1e-9)


def test_similar_urls_follow_the_listed_ones(spark):
    listed = [f"http://good{i}.org/fr/garden/{i}" for i in range(50)] + [f"http://b{i}.example.com/de/casino-win/{i}" for i in range(50)]
    df = spark.createDataFrame(list(enumerate([*listed, "http://x.info/garden/7", "http://y.info/casino-win/7"])), "page_id long, url string")
    assert [r.verdict for r in judge(df).where(F.col("page_id") >= 100).orderBy("page_id").collect()] == ["allow", "block"]


def by_counting(urls, rules):
    """Scores from plain counts: each context's successors smoothed with those of the shorter context."""
    symbols = "^abcdefghijklmnopqrstuvwxyz0*/.-_?=&$"

    def coded(url):
        shown = ["0" if c.isascii() and c.isdigit() else c.lower() if c.isascii() else "*" for c in url.split("://", 1)[1]]
        return ["^", "^", *[c if c in symbols[1:-1] else "*" for c in shown], "$"]

    def verdict(url):
        host, _, path = url.split("://", 1)[1].partition("/")
        return next((v for v, h, p in rules if host == h and f"/{path}".startswith(p)), None)

    counts = {"allow": Counter(), "block": Counter()}
    for url in urls:
        if verdict(url):
            text = coded(url)
            counts[verdict(url)].update(tuple(text[i - k:i + 1]) for i in range(2, len(text)) for k in range(3))

    def chance(seen, run):
        if not run:
            return 1 / len(symbols)
        after = [n for other, n in seen.items() if len(other) == len(run) and other[:-1] == run[:-1]]
        shorter = chance(seen, run[1:])
        return (seen[run] + len(after) * shorter) / (sum(after) + len(after)) if after else shorter

    def ratio(url):
        text = coded(url)
        logs = [math.log(chance(counts["allow"], tuple(text[i - 2:i + 1])) / chance(counts["block"], tuple(text[i - 2:i + 1]))) for i in range(2, len(text))]
        return sum(logs) / len(logs)

    means = [[ratio(u) for u in urls if verdict(u) == v] for v in ("allow", "block")]
    threshold = sum(sum(m) / len(m) for m in means) / 2
    return {i: ratio(u) - threshold for i, u in enumerate(urls)}


def test_scores_and_threshold_equal_plain_counts(spark):
    draw = random.Random(5)
    words = ["news", "Garden", "cheap", "pills", "é", "42", "a-b", "q=1&r", "$^"]
    urls = [f"http://{draw.choice(['good.test', 'bad.test', 'other.test'])}/{'/'.join(draw.choices(words, k=draw.randint(0, 4)))}" for _ in range(120)]
    rules = [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    got = judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    expected = by_counting(urls, rules)
    assert all(abs(r.score - expected[r.page_id]) < 1e-9 for r in got) and len(got) == len(urls)
    judged = [(r.verdict, r.score >= 0) for r in got if r.rule is None]
    assert judged and set(judged) <= {("allow", True), ("block", False)}
