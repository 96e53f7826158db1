"""Audits of landed observations: what repeats, what changed, what drops.

All are aggregations. Where few keys recur, rows are combined before the shuffle, so a
hot indicator or landing is pre-aggregated; where most keys occur once, rows are dealt
by key into parts of bounded size first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions import is_usable_value
from yearpanel.operators.clean import Settle, clean_enrich
from yearpanel.operators.landings import source_view
from yearpanel.session import parts_for
from yearpanel.sources.classification import region_lookup


def distinct_years(observations: DataFrame) -> DataFrame:
    """Distinct raw date texts as landed (quarterly forms and null included)."""
    return observations.select("date").distinct()


def indicator_label_history(observations: DataFrame) -> DataFrame:
    """Each (indicator, label) pair as landed, with row count and first and
    last landing time."""
    return observations.groupBy(
        F.col("indicator.id").alias("indicator_id"), F.col("indicator.value").alias("label")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def latest_landing_per_key(observations: DataFrame) -> DataFrame:
    """The source view: per (indicator, code, date) the latest landing's record."""
    v = source_view(observations, columns=["indicator", "value", "country"], parts=parts_for(observations))
    return v.select(
        F.col("indicator.id").alias("indicator_id"), "countryiso3code", "date", "fetch_id",
        "landed_at", "value", F.col("country.value").alias("country_name"),
        F.col("indicator.value").alias("indicator_value"),
    )


def value_revisions(observations: DataFrame) -> DataFrame:
    """Keys whose value changed between landings, with the first and latest
    value.

    A key has two or more distinct values exactly when its smallest and
    largest value differ, which a hash aggregation over fixed-width columns
    finds in one pass. The exact distinct counts and the first and latest
    rows are then computed for those keys only, so the expensive aggregation
    sees a small share of the landings.
    """
    rows = observations.where(
        F.col("countryiso3code").isNotNull() & F.col("date").isNotNull() & is_usable_value("value")
    ).select(
        F.col("indicator.id").alias("indicator_id"), "countryiso3code", "date", "fetch_id", "landed_at", "value"
    )
    keys = ["indicator_id", "countryiso3code", "date"]
    revised = (
        rows.groupBy(*keys)
        .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select(*keys)
    )
    g = rows.join(revised, keys, "left_semi").groupBy(*keys).agg(
        F.count_distinct("fetch_id").alias("landings"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.struct("landed_at", "fetch_id", "value")).alias("_first"),
        F.max(F.struct("landed_at", "fetch_id", "value")).alias("_last"),
    )
    return g.where(F.col("distinct_values") >= 2).select(
        "indicator_id", "countryiso3code", "date", "landings", "distinct_values",
        F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value"),
        F.col("_last.landed_at").alias("last_landed_at"),
    )


def duplicate_landing_audit(observations: DataFrame) -> DataFrame:
    """Landings holding some row more than once, with total and distinct rows.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    # Equal rows agree in these columns, whose groups are small.
    dealt = observations.repartition(parts_for(observations), "fetch_id", "countryiso3code", "date")
    per_row = dealt.groupBy(*observations.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_landing = per_row.groupBy("fetch_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_landing.where(F.col("rows") > F.col("distinct_rows"))


def unmatched_country_codes(observations: DataFrame, classification: DataFrame) -> DataFrame:
    """Codes of observations that find no classification row (null and empty
    codes never match), with rows, landings and distinct names."""
    lookup = region_lookup(classification)
    missing = observations.join(
        lookup, observations["countryiso3code"] == lookup["code"], "left_anti"
    )
    return missing.groupBy("countryiso3code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fetch_id").alias("landings"),
        F.count_distinct(F.col("country.value")).alias("names"),
    )


def batch_key_check(
    observations: DataFrame, classification: DataFrame, settle: Settle | None = None
) -> DataFrame:
    """Fact keys occurring more than once within one landing's cleaned rows;
    such a landing would fail an insert or an upsert. ``settle`` is for the rejected
    landings, as in :func:`clean.reject_non_year_landings`."""
    cleaned = clean_enrich(observations, classification, keep=("fetch_id",), settle=settle).rows
    keys = ("fetch_id", "indicator_id", "year", "country_code")
    return (
        cleaned.select(*keys).repartition(parts_for(observations), *keys).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
