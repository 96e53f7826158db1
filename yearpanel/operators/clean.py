"""Cleaning raw observations into fact rows.

The steps follow the feed's loader: select and rename the six needed fields,
drop rows without a year or value, read the year as an integer (rejecting whole
landings that carry non-year dates such as ``2021Q3``), and attach the region
by an inner join to the classification.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions import is_digit_text, is_usable_value, text_year
from yearpanel.schemas import FACT_COLUMNS, WATCHLIST_FACT_COLUMNS
from yearpanel.sources.classification import region_lookup

Settle = Callable[[DataFrame], DataFrame]

# Raw field -> fact column, in fact-table order.
RAW_TO_FACT = (
    ("date", "year"),
    ("countryiso3code", "country_code"),
    ("country.value", "country_name"),
    ("indicator.id", "indicator_id"),
    ("indicator.value", "indicator_value"),
    ("value", "value"),
)


@dataclass
class Cleaned:
    """Clean rows plus the landings that were rejected, with the offending date."""

    rows: DataFrame
    rejected: DataFrame


def rename_columns(observations: DataFrame, keep: tuple = ()) -> DataFrame:
    """Select the six needed fields under the fact table's names.

    ``year`` stays text here. ``keep`` carries extra raw columns along (such as
    ``fetch_id`` for per-landing checks).
    """
    return observations.select(
        *[F.col(c) for c in keep], *[F.col(src).alias(dst) for src, dst in RAW_TO_FACT]
    )


def drop_missing(df: DataFrame, year: str = "year", value: str = "value") -> DataFrame:
    """Drop rows whose year is null or whose value is null or NaN. Zeros,
    negatives and empty-text years stay."""
    return df.where(F.col(year).isNotNull() & is_usable_value(value))


def reject_non_year_landings(
    df: DataFrame, year: str = "year", landing: str = "fetch_id", settle: Settle | None = None
) -> Cleaned:
    """Cast the text year to int, rejecting whole landings with a non-year date.

    A landing is all-or-nothing: if any of its rows has a date that is not all
    digits, none of its rows pass. The rejected set is one row per (landing,
    offending date). ``settle`` may write it down and return it from there, so that
    its size is known before the rows are joined with it.
    """
    bad = ~is_digit_text(year) | text_year(year).isNull()
    rejected = df.where(bad).select(F.col(landing), F.col(year).alias("date")).distinct()
    if settle:
        rejected = settle(rejected)
    kept = df.join(rejected.select(landing), landing, "left_anti")
    typed = kept.withColumn(year, text_year(year))
    return Cleaned(typed.select(*df.columns), rejected)


def filter_countries(observations: DataFrame, names: DataFrame, name_col: str = "country_name") -> DataFrame:
    """Keep observations whose ``country.value`` equals one of ``names`` exactly
    (case, accents and spaces matter). A semi join, so repeats stay and no
    column is added."""
    wanted = names.select(F.col(name_col).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    return observations.join(
        wanted, observations["country"]["value"] == wanted["_name"], "left_semi"
    )


def watchlist_names(watchlist: DataFrame, list_name: str = "exports_watch") -> DataFrame:
    """The country names on one watchlist."""
    return watchlist.where(F.col("list_name") == F.lit(list_name)).select("country_name")


def region_join(df: DataFrame, classification: DataFrame, code_col: str = "countryiso3code") -> DataFrame:
    """Inner join on exact code equality, adding ``code`` and ``region``.

    Null, empty and unknown codes drop; null never matches null. Aggregates
    match and get a null region. The classification side is deduplicated by
    code so no observation is multiplied.
    """
    lookup = region_lookup(classification)
    return df.join(lookup, df[code_col] == lookup["code"], "inner")


def drop_join_key(df: DataFrame) -> DataFrame:
    """Remove the classification's ``code`` column after the region join."""
    return df.drop("code")


def clean_enrich(
    observations: DataFrame, classification: DataFrame, keep: tuple = (), settle: Settle | None = None
) -> Cleaned:
    """Raw observations -> fact rows (year, codes, names, value, region).

    Nothing is deduplicated: repeated rows and revised landings stay. The
    rejected landings are reported alongside.
    """
    renamed = rename_columns(observations, keep=("fetch_id", *[k for k in keep if k != "fetch_id"]))
    usable = drop_missing(renamed)
    cast = reject_non_year_landings(usable, settle=settle)
    joined = drop_join_key(region_join(cast.rows, classification, code_col="country_code"))
    out_cols = [*keep, *FACT_COLUMNS]
    return Cleaned(joined.select(*out_cols), cast.rejected)


def clean_watchlist(observations: DataFrame, names: DataFrame, keep: tuple = ()) -> Cleaned:
    """Raw observations of the watchlist countries -> fact rows without region.

    Rows are filtered to the listed names before the year check, so only a
    kept row with a non-year date rejects its landing.
    """
    renamed = rename_columns(
        filter_countries(observations, names),
        keep=("fetch_id", *[k for k in keep if k != "fetch_id"]),
    )
    usable = drop_missing(renamed)
    cast = reject_non_year_landings(usable)
    out_cols = [*keep, *WATCHLIST_FACT_COLUMNS]
    return Cleaned(cast.rows.select(*out_cols), cast.rejected)
