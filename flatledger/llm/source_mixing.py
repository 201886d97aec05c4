"""Mixing sources to target weights by budgeting down a tree.

Documents hang on a tree such as domain > language > source.  A token budget
flows from the root: each node shares it among its children by weight, no child
gets more than its documents can supply in the allowed epochs, and what a child
can't use goes to its siblings first.  Only when a whole subtree is short does
the rest move up to the siblings of its parent.  Each leaf then yields its
documents in seeded epochs: full passes, and of the last pass the prefix that
fills its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatledger.llm.common import GAP_PATTERN, stored

SEP = "\x1f"
#: Documents of a leaf are put in about this many per bucket to find where its last epoch ends.
DOCS_PER_BUCKET = 100_000


def count_words(text: Column) -> Column:
    """The number of words of a text; 0 for a null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(GAP_PATTERN.replace("[", "[^"))).cast("long")


def _weight(weights: Mapping[tuple[str, ...], float], path: Sequence[str]) -> Column:
    """The weight given to the node at `path`, 1 for nodes that aren't named."""
    known = [(k, w) for k, w in weights.items() if len(k) == len(path)]
    if not known:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for k, w in known for x in (SEP.join(k), float(w))))
    return F.coalesce(F.get(F.array(table[F.concat_ws(SEP, *path)]), F.lit(0)), F.lit(1.0))


def share(nodes: DataFrame, parent: Sequence[str], order: str) -> DataFrame:
    """Add `given`: the parent's `budget` shared by `weight`, at most `capacity` each.

    Children are taken by capacity / weight; those whose share at that point
    exceeds their capacity are filled, and the others share what is left.
    """
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    nodes = nodes.withColumn("ratio", ratio)
    by = Window.partitionBy(*parent)
    line = by.orderBy("ratio", order)
    before = F.coalesce(F.sum("capacity").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("capacity") * F.col("rest") <= F.col("weight") * (F.col("budget") - F.col("before"))
    nodes = nodes.withColumns({"before": before, "rest": rest}).withColumn("full", full)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(by)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(by)
    given = F.when(F.col("full"), F.col("capacity")).otherwise(
        F.greatest(F.lit(0.0), F.col("weight") * F.try_divide(left, open_weight))
    )
    return nodes.withColumn("given", F.coalesce(given, F.lit(0.0))).drop("ratio", "before", "rest", "full")


def leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    budget: float | None,
    max_epochs: float,
) -> DataFrame:
    """Each leaf's target in tokens.  `leaves` has the levels, `supply` and `n_docs`."""
    wanted = F.lit(True)
    for d in range(len(levels)):
        wanted = wanted & (_weight(weights, levels[: d + 1]) > 0)
    leaves = leaves.withColumn("capacity", F.when(wanted, F.col("supply") * float(max_epochs)).otherwise(0.0))
    above = None
    for d in range(len(levels)):
        path, parent = list(levels[: d + 1]), list(levels[:d])
        nodes = leaves.groupBy(*path).agg(
            F.sum("capacity").alias("capacity"), F.sum("supply").alias("supply"), F.sum("n_docs").alias("n_docs")
        )
        if above is None:
            total = F.lit(float(budget)) if budget is not None else F.sum("supply").over(Window.partitionBy())
            nodes = nodes.withColumn("budget", total.cast("double"))
        else:
            nodes = nodes.join(above.select(*parent, F.col("given").alias("budget")), parent)
        above = share(nodes.withColumn("weight", _weight(weights, path)), parent, levels[d])
    return above.select(*levels, "supply", "n_docs", F.col("given").alias("target"))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    id: str = "doc_id",
    text: str = "text",
    budget: float | None = None,
    max_epochs: float = 4,
    seed: int = 0,
    at_least_once: bool = False,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Choose documents so that the leaves reach their share of `budget` tokens (words).

    Returns a row for each time a document is used: `row`, a struct of the columns
    in `carry` (all by default), the level columns, n_tokens and epoch (from 0).
    `weights` holds a weight for each node by its path; nodes without one weigh 1,
    and weight 0 leaves a subtree out.  `budget` is the corpus size by default.

    With `at_least_once`, leaves beyond their share aren't cut: all of their
    documents are used once, and the other leaves are repeated towards their share.

    A leaf's last epoch ends with the document that reaches its target, so it may
    exceed that by less than one document.  Null levels form the group `unknown`.
    Rows that repeat an id are used together.  Documents without words are used in
    each full epoch, and in the last as their place in the order says.
    """
    names = [f"level_{n}" for n in levels]
    row = F.struct(*(F.col(f"`{c}`") for c in (carry or docs.columns)))
    placed = docs.select(
        row.alias("row"),
        F.col(id).alias("id"),
        count_words(F.col(text)).alias("n_tokens"),
        *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values())),
    )
    sizes = stored(spark, placed.select("id", "n_tokens", *names), "token-counts")
    leaves = sizes.groupBy(*names).agg(F.sum("n_tokens").alias("supply"), F.count(F.lit(1)).alias("n_docs"))
    leaves = stored(spark, leaves, "leaves")
    plan = leaf_budgets(leaves, names, weights, budget, max_epochs)
    if at_least_once:
        plan = plan.withColumn("target", F.greatest("target", F.col("supply").cast("double")))
    epochs = F.when(F.col("supply") > 0, F.floor(F.col("target") / F.col("supply") + 1e-9)).otherwise(int(at_least_once))
    plan = plan.withColumn("full_epochs", epochs.cast("int"))
    plan = plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("full_epochs") * F.col("supply")))
    plan = stored(spark, plan.withColumn("rest", F.when(F.col("rest") < 1e-6 * F.col("supply"), 0.0).otherwise(F.col("rest"))), "mixing-plan")

    # The last epoch's order is a seeded hash, cut into buckets whose sums show which bucket holds the end.
    order = F.xxhash64(F.lit(seed), F.col("full_epochs"), F.col("id"))
    n_buckets = F.ceil(F.col("n_docs") / DOCS_PER_BUCKET)
    in_order = sizes.join(plan, names).where("rest > 0").withColumn("order", order)
    in_order = in_order.withColumn("bucket", F.floor((F.col("order") / 2.0**64 + 0.5) * n_buckets))
    sums = in_order.groupBy(*names, "bucket", "rest").agg(F.sum("n_tokens").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*names).orderBy("bucket"))
    ends = sums.withColumn("upto", upto).where("upto >= rest and upto - n < rest")
    ends = ends.select(*names, "bucket", (F.col("rest") - F.col("upto") + F.col("n")).alias("need"))
    last = in_order.join(ends, [*names, "bucket"]).groupBy(*names, "order", "need").agg(F.sum("n_tokens").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*names).orderBy("order"))
    cuts = last.withColumn("upto", upto).where("upto - n < need").groupBy(*names).agg(F.max("order").alias("cut"))
    plan = stored(spark, plan.join(cuts, names, "left"), "mixing-cuts")

    used = F.col("full_epochs") + F.when(F.col("cut").isNotNull() & (order <= F.col("cut")), 1).otherwise(0)
    return (
        placed.join(plan.select(*names, "full_epochs", "cut"), names)
        .withColumn("used", used)
        .where("used > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("used") - 1)))
        .select("row", *(F.col(n).alias(k) for n, k in zip(names, levels)), "n_tokens", "epoch")
    )
