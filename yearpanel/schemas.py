"""Declared schemas of the panel's tables.

Schemas are declared rather than inferred so an empty batch keeps its columns
and a stream can start before any file exists.
"""

from pyspark.sql import types as T

CODE_LABEL = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("value", T.StringType())]
)

# One record of a feed page, nested as the feed sends it.
FEED_RECORD = T.StructType(
    [
        T.StructField("indicator", CODE_LABEL),
        T.StructField("country", CODE_LABEL),
        T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("decimal", T.IntegerType()),
    ]
)

# Raw observations as landed: one feed record plus its landing columns.
OBSERVATION = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("landed_at", T.TimestampType())]
    + FEED_RECORD.fields
)

# A landed page answer of the feed.
API_PAGE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("date_range", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Decoded page records, keyed by (fetch_id, page, item).
DECODED_RECORD = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + FEED_RECORD.fields
)

FACT_KEY = ("indicator_id", "year", "country_code")

FACT = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("indicator_value", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("region", T.StringType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT.fields)

# The watchlist fact table has no region.
WATCHLIST_FACT = T.StructType([f for f in FACT.fields if f.name != "region"])
WATCHLIST_FACT_COLUMNS = tuple(f.name for f in WATCHLIST_FACT.fields)

LEDGER = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("config", T.StringType()),
        T.StructField("logs", T.StringType()),
    ]
)
LEDGER_COLUMNS = tuple(f.name for f in LEDGER.fields)

CATALOGUE = T.StructType(
    [
        T.StructField("indicator_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("source_note", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
