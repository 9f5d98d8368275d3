"""Accepting or rejecting URLs by how their characters run.

Listed hosts and paths decide first. The URLs they accept and those they reject also train one
character model each: a variable-order Markov model in which a context's seen successors are
smoothed with those of the shorter context (Witten-Bell). Other URLs are judged by the difference
of the two log-likelihoods, divided by their length, against a threshold set on the listed URLs.

A model is a table of all runs of three symbol classes, so its size is fixed. Training and scoring
are DataFrame expressions throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.session import cut_lineage

# (verdict, host, path): the rule fits the host and its subdomains where the path starts so.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Symbols of the models: digits count as 0, characters not listed as *. The first starts a URL, the last ends it.
SYMBOLS = "^" + SMALL + "0*/.-_?=&$"
N = len(SYMBOLS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and where ``://`` is missing."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def symbol_codes(url: Column) -> Column:
    """Places in SYMBOLS of the URL's characters after ``://``, and of its end."""
    text = F.translate(F.substring(url, F.instr(url, "://") + 3, F.length(url)), CAPITALS + "123456789^$", SMALL + "0" * 9 + "**")
    letters = F.filter(F.split(F.regexp_replace(text, r"[^a-z0*/.\-_?=&]", "*"), ""), lambda c: c != "")
    return F.transform(F.concat(letters, F.array(F.lit("$"))), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)


def likelihood_ratios(labelled: DataFrame) -> DataFrame:
    """From ``codes`` and ``accepted``: for every run of three symbols (``run``, their number in base N),
    the log of how much likelier the third is after the other two in accepted than in rejected URLs."""
    # Each code beside the two before it.
    zero = F.array(F.lit(0))
    beside = F.arrays_zip(F.concat(zero, zero, "codes").alias("a"), F.concat(zero, "codes").alias("b"), F.col("codes").alias("c"))
    runs = F.transform(F.slice(beside, F.lit(1), F.size("codes")), lambda x: (x["a"] * N + x["b"]) * N + x["c"])
    three = labelled.select("accepted", F.explode(runs).alias("run")).groupBy("accepted", "run").agg(F.count("*").alias("n"))
    spark = labelled.sparkSession
    model = (spark.range(N ** 3).select(F.col("id").alias("run"), F.explode(F.array(F.lit(True), F.lit(False))).alias("accepted"))
             .withColumn("p", F.lit(1.0 / N)))
    for order in (1, 2, 3):  # from the shortest context to the longest
        shorter = N ** order
        counts = three.groupBy("accepted", (F.col("run") % shorter).alias("tail")).agg(F.sum("n").alias("n"))
        context = (F.col("tail") / N).cast("long")
        totals = counts.groupBy("accepted", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        model = (model.withColumn("tail", F.col("run") % shorter).withColumn("context", context)
                 .join(counts, ["accepted", "tail"], "left").join(totals, ["accepted", "context"], "left")
                 .select("accepted", "run", ((F.coalesce("n", F.lit(0)) + F.coalesce("kinds", F.lit(1)) * F.col("p"))
                                             / (F.coalesce("total", F.lit(0)) + F.coalesce("kinds", F.lit(1)))).alias("p")))
    sign = F.when(F.col("accepted"), 1.0).otherwise(-1.0)
    return model.groupBy("run").agg(F.sum(sign * F.log("p")).alias("ratio"))


def mean_ratio(codes: Column, table: Column) -> Column:
    """The mean of the ratios in ``table`` over a URL's symbols."""
    start = F.struct(F.lit(0).alias("context"), F.lit(0.0).alias("total"))

    def step(state: Column, code: Column) -> Column:
        run = state["context"] * N + code
        return F.struct((run % (N * N)).cast("int").alias("context"), (state["total"] + F.get(table, run.cast("int"))).alias("total"))

    return F.aggregate(codes, start, step, lambda state: state["total"] / F.size(codes))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row of ``pages``.

    ``score`` is the length-normalised ratio less the threshold: 0 or more allows. The threshold lies
    midway between the mean ratios of the accepted and the rejected URLs. Without URLs of both kinds
    to learn from, and for URLs that are null or lack ``://``, the score is 0."""
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key), F.col(url).alias("_url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules or RULES)).withColumn(
        "codes", F.when(F.instr("_url", "://") > 0, symbol_codes(F.col("_url"))))
    labelled = parts.where(F.col("fit").isNotNull()).select("codes", (F.col("fit.verdict") == "allow").alias("accepted"))
    # N ** 3 numbers, whatever the input, stored as one row. Plans only refer to it: as a constant it would be written into each.
    ratios = F.transform(F.array_sort(F.collect_list(F.struct("run", "ratio"))), lambda x: x["ratio"])
    table = cut_lineage(likelihood_ratios(labelled).agg(ratios.alias("ratios"))).scalar()
    ratio = lambda df: df.withColumn("_table", table).withColumn("ratio", mean_ratio(F.col("codes"), F.col("_table"))).drop("_table")
    means = ratio(labelled).groupBy("accepted").agg(F.avg("ratio").alias("mean")).collect()
    score = F.col("ratio") - F.lit(sum(r["mean"] for r in means) / 2) if len(means) == 2 else F.lit(0.0)
    parts = ratio(parts)
    scored = parts.withColumn("score", F.coalesce(score, F.lit(0.0)))
    verdict = F.coalesce("fit.verdict", F.when(F.col("score") >= 0, "allow").otherwise("block"))
    return scored.select(key, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"))


# Host, path and rule of every page; the verdict where a rule gives it.
PAGE_RULES_SQL = r"""
WITH r AS (SELECT page_id, CASE WHEN url LIKE '%://%' THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
p AS (SELECT page_id, regexp_extract(rest, '^[^/?#]*') AS h, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM r),
q AS (SELECT page_id, translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM p)
SELECT page_id, host, path,
  CASE WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
       WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
       WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
       WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
FROM q
"""
