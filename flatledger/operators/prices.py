"""Resale prices over time: trends, a mix-adjusted index, and estimates for later sales."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import KEY


def price_per_sqm() -> Column:
    """Price per square metre; null without a price or an area above 0."""
    return F.when(F.col("floor_area_sqm") > 0, F.col("resale_price") / F.col("floor_area_sqm").cast("double"))


def price_trends(facts: DataFrame) -> DataFrame:
    """Median prices per month, town and flat type, and the change on the year.

    A median of an even number of prices is the mean of the middle two.  The change
    compares with exactly 12 calendar months earlier; a missing month is not bridged.
    """
    trends = facts.groupBy("month", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.median("resale_price").alias("median_price"),
        F.median(price_per_sqm()).alias("median_price_sqm"),
    )
    number = (F.year("month") * 12 + F.month("month")).cast("long")
    year_ago = Window.partitionBy("town", "flat_type").orderBy(number).rangeBetween(-12, -12)
    earlier = F.nullif(F.first("median_price").over(year_ago), F.lit(0.0))
    return trends.withColumn("yearly_change", F.col("median_price") / earlier - 1)


def resale_price_index(facts: DataFrame) -> DataFrame:
    """A quarterly price index, adjusted for the mix of towns, flat types and sizes.

    One least-squares fit of the price's logarithm on a constant, the logarithm of the
    floor area, and an effect per town, flat type and quarter.  Spark adds up what the
    fit needs per combination of the three; the driver solves a system with one
    unknown per town, type and quarter.  Null where the sales don't determine how a
    quarter compares with the first.
    """
    quarter = F.trunc("month", "quarter").alias("quarter")
    area, price = F.log(F.col("floor_area_sqm").cast("double")).alias("a"), F.log("resale_price").alias("p")
    rows = facts.where("resale_price > 0 and floor_area_sqm > 0").select("town", "flat_type", quarter, area, price)
    sums = [F.sum(x).alias(n) for n, x in {"a": F.col("a"), "p": F.col("p"), "aa": F.col("a") ** 2, "ap": F.col("a") * F.col("p")}.items()]
    cells = rows.groupBy("town", "flat_type", "quarter").agg(F.count(F.lit(1)).alias("n"), *sums).collect()
    schema = "quarter date, sales bigint, price_index double"
    quarters = sorted({c["quarter"] for c in cells})
    names = [("quarter", q) for q in quarters]
    names += sorted({("town", c["town"]) for c in cells}) + sorted({("flat_type", c["flat_type"]) for c in cells})
    place = {name: i + 2 for i, name in enumerate(names)}
    size, sales = len(names) + 2, dict.fromkeys(quarters, 0)
    # Areas and prices are centred, which changes no quarter's effect and keeps digits.
    total = max(sum(c["n"] for c in cells), 1)
    a0, p0 = (sum(c[k] for c in cells) / total for k in "ap")
    left, right = np.zeros((size, size)), np.zeros(size)
    for c in cells:
        n, a, p = c["n"], c["a"] - c["n"] * a0, c["p"] - c["n"] * p0
        at = [0, *(place[k, c[k]] for k in ("quarter", "town", "flat_type"))]
        left[np.ix_(at, at)] += n
        left[at, 1] += a
        left[1, at] += a
        left[1, 1] += c["aa"] - 2 * a0 * c["a"] + n * a0 * a0
        right[at] += p
        right[1] += c["ap"] - a0 * c["p"] - p0 * c["a"] + n * a0 * p0
        sales[c["quarter"]] += n
    # Scaled to a unit diagonal, so that small groups don't look like rounding errors.
    scale = 1 / np.sqrt(np.where(np.diag(left) > 1e-9, np.diag(left), 1.0))
    left = left * np.outer(scale, scale)
    inverse = np.linalg.pinv(left, rcond=1e-10, hermitian=True)
    effects = scale * (inverse @ (scale * right))
    known = inverse @ left  # projects onto what the rows determine
    out = []
    for i, q in enumerate(quarters):
        contrast = np.zeros(size)
        contrast[2 + i] += scale[2 + i]
        contrast[2] -= scale[2]
        settled = np.abs(known @ contrast - contrast).max() <= 1e-6 * np.abs(contrast).max()
        out.append((q, sales[q], float(100 * np.exp(effects[2 + i] - effects[2])) if settled else None))
    return facts.sparkSession.createDataFrame(out, schema)


#: What a price is learned from besides floor area, as categories and as numbers.
CATEGORIES = ["town", "flat_type", "flat_model", "storey_range"]
NUMBERS = ["month_number", "area", "area_squared", "lease_year"]


def _model_columns(sales: DataFrame) -> DataFrame:
    area = F.log(F.greatest(F.col("floor_area_sqm").cast("double"), F.lit(1.0)))
    return sales.select(
        *KEY,
        "resale_price",
        F.log("resale_price").alias("log_price"),
        *[F.coalesce(c, F.lit("")).alias(f"{c}_text") for c in CATEGORIES],
        (F.months_between("month", F.lit("2000-01-01")) / 12).alias("month_number"),
        area.alias("area"),
        (area * area).alias("area_squared"),
        F.col("lease_commence_date").cast("double").alias("lease_year"),
    )


def estimate_prices(facts: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Estimate the price of every sale from `cutoff` on, learning from earlier sales only.

    A ridge regression of the price's logarithm on size, lease, month, town, type,
    model and storeys.  Missing numbers count as the earlier sales' median, and values
    unseen before as average.  Without earlier sales every estimate is 1.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    sales = _model_columns(facts.where("resale_price > 0"))
    earlier, later = sales.where(F.col("month") < F.lit(cutoff)), sales.where(F.col("month") >= F.lit(cutoff))
    bounds = earlier.agg(F.min("log_price"), F.max("log_price"), F.count("lease_year")).first()
    if bounds[0] is None:
        return later.select(*KEY, "resale_price", F.lit(1.0).alias("estimated_price"))
    numbers = NUMBERS if bounds[2] else NUMBERS[:-1]
    indexed, hot = [f"{c}_index" for c in CATEGORIES], [f"{c}_hot" for c in CATEGORIES]
    steps = [
        StringIndexer(inputCols=[f"{c}_text" for c in CATEGORIES], outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=hot, dropLast=False),
        Imputer(inputCols=numbers, outputCols=[f"{c}_full" for c in numbers], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_full" for c in numbers] + hot, outputCol="features"),
        LinearRegression(labelCol="log_price", regParam=1e-4, solver="auto"),
    ]
    estimated = Pipeline(stages=steps).fit(earlier).transform(later)
    # A far-off size or year can't carry an estimate beyond all prices seen.
    within = F.least(F.greatest("prediction", F.lit(bounds[0])), F.lit(bounds[1]))
    return estimated.select(*KEY, "resale_price", F.exp(within).alias("estimated_price"))
