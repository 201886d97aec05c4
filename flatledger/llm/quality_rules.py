"""Quality rules judged per document and per host.

Each document is measured on its whole text.  Rules turn the measures into
failures, failures are added up per host, and each host's failure rates are
shrunk towards the corpus rate with a beta prior fitted to all hosts, so a host
with three documents isn't condemned by one bad page.  A document stays if it
passes the base rules and its host passes every rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import GAPS, let, stored, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a window of REPEAT_WINDOW words that occurs twice or more."""
    hashes = F.when(
        F.size(tokens) >= REPEAT_WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(tokens, i, REPEAT_WINDOW)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        alike = lambda j, x: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        starts = F.array_sort(
            F.transform(F.filter(ordered, lambda x, j: alike(j - 1, x) | alike(j + 1, x)), lambda x: x["i"])
        )
        zero = F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last"))
        step = lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(REPEAT_WINDOW), i - acc["last"])).alias("n"), i.alias("last")
        )
        return F.aggregate(starts, zero, step)["n"]

    return let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(
                F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
                covered,
            )
        ),
    )


def measures(text: Column) -> Column:
    """A struct of the measures of one text; a null text has none of anything.

    n_words; word_chars, the characters in words; n_symbols, the characters of
    `#*$%&|<>`; n_dup_lines, the lines with a word that equal an earlier line;
    n_repeat_words, the words in 8-word windows that the text holds twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, GAPS, "")) > 0)
    of_words = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")
        ),
    )
    return F.struct(
        of_words["n_words"].alias("n_words"),
        F.length(F.translate(text, GAPS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        of_words["n_repeat_words"].alias("n_repeat_words"),
    )


def base_rules(m: Column) -> dict[str, Column]:
    """Rules a document must pass by itself: true where it fails."""
    return {
        "too_short": m["n_words"] < 20,
        "repetitive": 100 * m["n_repeat_words"] > 30 * m["n_words"],
    }


def host_rules(m: Column) -> dict[str, Column]:
    """Rules counted per host: the base rules, symbol-laden text and copied lines."""
    return base_rules(m) | {
        "symbols": 10 * m["n_symbols"] > m["word_chars"],
        "copied_lines": m["n_dup_lines"] >= 10,
    }


def host_verdicts(spark: SparkSession, fails: DataFrame, rules: Sequence[str], max_rate: float) -> DataFrame:
    """One row per host: shrunk failure rate of each rule and whether the host is rejected.

    `fails` has the column host and a boolean column per rule.  With rate p_i =
    f_i / n_i of host i, the beta prior takes its mean from all documents and its
    strength from the spread of the p_i beyond what chance gives hosts of these
    sizes.  The shrunk rate is (f_i + mean * strength) / (n_i + strength).
    """
    counts = stored(
        spark,
        fails.groupBy("host").agg(
            F.count(F.lit(1)).alias("n_docs"), *(F.sum(F.col(r).cast("long")).alias(r) for r in rules)
        ),
        "host-counts",
    )
    total, hosts = F.sum("n_docs"), F.count(F.lit(1))
    priors = []
    for r in rules:
        mean = F.sum(r) / total
        spread = F.sum(F.col(r) * F.col(r) / F.col("n_docs")) / total - mean * mean
        beyond = F.greatest(spread - mean * (1 - mean) * hosts / total, F.lit(1e-9))
        strength = F.greatest(F.lit(1.0), F.least(F.lit(1e6), mean * (1 - mean) / beyond - 1))
        priors.append(F.struct(mean.alias("mean"), strength.alias("strength")).alias(r))
    prior = counts.agg(F.struct(*priors).alias("prior")).scalar()
    known = counts.withColumn("prior", prior)
    rates = {
        r: (F.col(r) + F.col("prior")[r]["mean"] * F.col("prior")[r]["strength"])
        / (F.col("n_docs") + F.col("prior")[r]["strength"])
        for r in rules
    }
    known = known.select("host", "n_docs", *(rate.alias(f"{r}_rate") for r, rate in rates.items()))
    worst = F.greatest(*(F.col(f"{r}_rate") for r in rules))
    return known.withColumn("host_rejected", worst > max_rate)


def judge(
    spark: SparkSession,
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    carry: Sequence[str] | None = None,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Measure every document and judge it by the base rules and by its host.

    Returns a row per input row: `row`, a struct of the columns named in `carry`
    (all of them by default); `m`, the measures; base_failed; host_rejected; kept.
    A null or empty text has no words and so fails as too short.  Null and empty
    hosts count as one host.  Repeated rows are judged, and counted, each.
    """
    key = F.coalesce(F.col(host).cast("string"), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in (carry or docs.columns)))
    measured = stored(
        spark, docs.select(row.alias("row"), key.alias("host"), measures(F.col(text)).alias("m")), "measured"
    )
    rules: Mapping[str, Column] = host_rules(F.col("m"))
    fails = measured.select("host", *(c.alias(r) for r, c in rules.items()))
    hosts = stored(spark, host_verdicts(spark, fails, list(rules), max_host_rate), "hosts")
    failed = F.lit(False)
    for rule in base_rules(F.col("m")).values():
        failed = failed | rule
    return (
        measured.join(hosts.select("host", "host_rejected"), "host", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .select("row", "m", "base_failed", "host_rejected", "kept")
    )


def keep_good(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents that `judge` keeps, with the columns they came with."""
    return judge(spark, docs, **options).where("kept").select("row.*")
