"""Estimates of values that economies have not reported.

Each series, an indicator in one country, is fitted by a line over its years. A few noisy
values don't carry a slope, so slopes are shrunk towards none, which leaves the mean. How
much is best differs by indicator. It is learned by estimating every reported value from
the others of its series. The fits need only sums, which Spark adds up in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.functions import is_ranked_region, is_usable_value

SERIES = ("indicator_id", "country_code")
#: Amounts added to the squared spread of a series' years, from nearly no slope to the full one.
SHRINKAGES = (1e9, 32.0, 8.0, 2.0, 0.5, 0.0)
_SUMS = {"n": "1D", "x": "x", "v": "value", "xx": "x * x", "xv": "x * value"}


def reported_values(facts: DataFrame) -> DataFrame:
    """Reported values of classified economies, one per key. Copies count once. ``x`` is the
    year, moved near zero to keep sums exact."""
    usable = facts.where(is_ranked_region("region") & is_usable_value("value"))
    values = usable.groupBy(*SERIES, "year").agg(F.max("value").alias("value"))
    return values.withColumn("x", F.col("year") - F.lit(2000.0))


def _fit(sums: dict[str, Column], shrinkage: Column) -> Column:
    """The value at ``x`` on the line through a series given by its sums."""
    mean_x, mean_v = sums["x"] / sums["n"], sums["v"] / sums["n"]
    spread = sums["xx"] - sums["x"] * mean_x + shrinkage
    slope = F.when(spread > 1e-6, (sums["xv"] - sums["x"] * mean_v) / spread).otherwise(0.0)
    return mean_v + slope * (F.col("x") - mean_x)


def series_sums(values: DataFrame) -> DataFrame:
    """Sums that the fit of each series needs."""
    return values.groupBy(*SERIES).agg(*[F.sum(F.expr(term)).alias(f"sum_{name}") for name, term in _SUMS.items()])


def held_out_errors(values: DataFrame, sums: DataFrame) -> DataFrame:
    """Per indicator the ``shrinkage`` with the least ``error`` and the number of values
    ``held_out`` to learn it: each was estimated without itself. The error is the mean
    of relative errors, where those over 1 count as 1."""
    others = {name: F.col(f"sum_{name}") - F.expr(term) for name, term in _SUMS.items()}
    errors = [
        F.least(F.abs(_fit(others, F.lit(s)) - F.col("value")) / F.abs("value"), F.lit(1.0)) for s in SHRINKAGES
    ]
    tested = values.join(sums, list(SERIES)).where("sum_n > 1 and value != 0")
    # Rounded, so that the order of the sums can't decide between equal errors.
    means = tested.groupBy("indicator_id").agg(
        F.count("*").alias("held_out"),
        F.array(*[F.struct(F.round(F.avg(e), 9).alias("error"), F.lit(-s).alias("less")) for e, s in zip(errors, SHRINKAGES)]).alias("all"),
    )
    best = F.array_min("all")
    return means.select("indicator_id", (-best["less"]).alias("shrinkage"), best["error"].alias("error"), "held_out")


def missing_keys(values: DataFrame) -> DataFrame:
    """Years without a value of every series, between the first and the last year of its
    indicator."""
    spans = values.groupBy("indicator_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    series = values.select(*SERIES).distinct().join(spans, "indicator_id")
    years = series.select(*SERIES, F.explode(F.sequence("first", "last")).alias("year"))
    return years.join(values, [*SERIES, "year"], "left_anti")


def estimate_missing(values: DataFrame, sums: DataFrame, errors: DataFrame) -> DataFrame:
    """An ``estimate`` for every missing key. Indicators without held-out values, because no
    series has two, keep the means."""
    keys = missing_keys(values).withColumn("x", F.col("year") - F.lit(2000.0))
    known = keys.join(sums, list(SERIES)).join(errors.select("indicator_id", "shrinkage"), "indicator_id", "left")
    fit = _fit({name: F.col(f"sum_{name}") for name in _SUMS}, F.coalesce("shrinkage", F.lit(SHRINKAGES[0])))
    return known.select("indicator_id", "year", "country_code", fit.alias("estimate"))
