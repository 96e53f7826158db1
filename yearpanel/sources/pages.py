"""Landed feed pages: validation, end-of-data, decoding into records.

A page body is a JSON array ``[metadata, [record, ...]]``. Element 1 holds the
records; a body with fewer than two elements, or whose element 1 is empty or
null, marks the end of data. Error answers have a non-200 status and a
one-element body; a truncated body is not valid JSON.

Parsing is done by Spark's JSON reader (``from_json``), which accepts the
feed's bare ``NaN`` numbers. A body is first split into its elements as text
(which also validates it), then element 1 is parsed with the declared record
schema. No Python runs per row.

A request is one ``fetch_id``. Identical page rows (a page landed twice) count
once. Where only page-level flags are needed (cutoff, quarantine), duplicates
are dropped after parsing on the narrow page columns, so bodies are never
shuffled; where records or bodies are needed (ingest, paged source), whole
page rows are deduplicated before parsing; streams keep only the narrow
columns and a SHA-256 of the body in their deduplication state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearpanel.schemas import FEED_RECORD
from yearpanel.session import parts_for

PAGE_COLUMNS = ("fetch_id", "indicator", "date_range", "page", "status", "fetched_at")
RECORD_FIELDS = tuple(f.name for f in FEED_RECORD.fields)
#: Pages whose bodies one task compares at most.
PAGES_PER_PART = 3_000


@dataclass
class Decoded:
    """Decoded rows plus the pages or requests that were set aside, with a reason."""

    rows: DataFrame
    rejected: DataFrame
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the parsed pages kept for reuse between the two outputs."""
        if self.cached is not None:
            self.cached.unpersist()


def parse_pages(pages: DataFrame, with_records: bool = True) -> DataFrame:
    """Add page flags and, with ``with_records``, the parsed record list.

    * ``valid``   -- the body is one JSON value and nothing else;
    * ``is_end``  -- a valid body that isn't an array, has fewer than two elements or an
      empty or null element 1 (the end of data);
    * ``records`` -- element 1 as ``array<record>`` (null when absent).

    The first parse splits the body into its elements as compact JSON text,
    so the end-of-data test reads element 1's text and needs no second parse;
    records are parsed only when asked for.
    """
    # Inside an array, before a last element that no body can hold itself, a valid body is
    # all that comes before that element.
    texts = T.ArrayType(T.StringType())
    last = F.xxhash64("body").cast("string")
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(","), last, F.lit("]")), texts)
    valid = F.coalesce((F.size("_whole") == 2) & (F.get("_whole", F.lit(1)) == last), F.lit(False))
    parts = F.when(F.col("valid"), F.from_json(F.col("body"), texts))
    second = F.when(F.size(F.col("_parts")) >= 2, F.element_at(F.col("_parts"), 2))
    has_list = second.isNotNull() & second.startswith("[") & (second != F.lit("[]"))
    out = (
        # Each parse is a column of its own, so that it runs once for all that read it.
        pages.withColumn("_whole", whole)
        .withColumn("valid", valid)
        .drop("_whole")
        .withColumn("_parts", parts)
        .withColumn("is_end", F.col("valid") & ~F.coalesce(has_list, F.lit(False)))
    )
    if with_records:
        out = out.withColumn("records", F.when(has_list, F.from_json(second, T.ArrayType(FEED_RECORD))))
    return out.drop("_parts")


def body_hash(col: str = "body"):
    return F.sha2(F.col(col), 256)


def explode_records(parsed: DataFrame, lead: tuple = ("fetch_id", "page")) -> DataFrame:
    """One row per record of ``records``: the lead columns, the 1-based
    ``item`` position and the record's fields.

    Pages without records are dropped after they are taken apart: to drop them before,
    Spark would parse every body a second time."""
    outer = parsed.select(*lead, F.posexplode_outer(F.col("records")).alias("_pos", "_rec"))
    exploded = outer.where(F.col("_pos").isNotNull())
    return exploded.select(
        *lead, (F.col("_pos") + 1).cast("int").alias("item"),
        *[F.col(f"_rec.{f}").alias(f) for f in RECORD_FIELDS],
    )


def distinct_rows(pages: DataFrame) -> DataFrame:
    """Page rows with their bodies, identical ones once. Requests are dealt into parts of so
    many pages that a part's bodies fit in memory, and stay together for what follows."""
    parts = parts_for(pages, PAGES_PER_PART)
    return pages.select(*PAGE_COLUMNS, "body").repartition(parts, "fetch_id").distinct()


def page_decode(pages: DataFrame) -> Decoded:
    """Decode every page row, whatever its status; a page landed twice yields
    its records twice. Bodies that are not valid JSON give no rows and are
    reported."""
    parsed = parse_pages(pages)
    rows = explode_records(parsed)
    bad = parsed.where(~F.col("valid")).select(*PAGE_COLUMNS, F.lit("malformed").alias("reason"))
    return Decoded(rows, bad)


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot be used: a non-200 status (reason ``status``) or a
    200 page whose body is not valid JSON (``malformed``). End-of-data pages
    are not bad. Identical page rows count once."""
    parsed = parse_pages(pages, with_records=False)
    reason = F.when(F.col("status") != 200, F.lit("status")).when(~F.col("valid"), F.lit("malformed"))
    return (
        parsed.select("fetch_id", "page", "status", reason.alias("reason"), "fetched_at")
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def page_cutoff(pages: DataFrame) -> DataFrame:
    """Per request, the pages before its first bad page (failed status, invalid
    JSON, or an end-of-data page); all pages when none is bad."""
    parsed = parse_pages(pages, with_records=False)
    bad = (F.col("status") != 200) | ~F.col("valid") | F.col("is_end")
    narrow = parsed.select(*PAGE_COLUMNS, bad.alias("bad")).distinct()
    cut = narrow.groupBy("fetch_id").agg(F.min(F.when(F.col("bad"), F.col("page"))).alias("_cut"))
    kept = narrow.join(cut, "fetch_id").where(F.col("_cut").isNull() | (F.col("page") < F.col("_cut")))
    return kept.select(*PAGE_COLUMNS)


def paged_source(pages: DataFrame) -> Decoded:
    """Every request's pages in page order up to, not including, the first
    end-of-data page. A request with a failed page before that end returns no
    rows and is reported with the page and reason.

    The end-of-data test looks at the body only, as the feed client does: an
    error answer with a one-element body ends the data.
    """
    distinct = distinct_rows(pages)
    parsed = parse_pages(distinct, with_records=False)
    narrow = parsed.select("fetch_id", "page", "status", "valid", "is_end")
    bounds_all = narrow.groupBy("fetch_id").agg(
        F.min(F.when(F.col("is_end"), F.col("page"))).alias("end_page")
    )
    failed = (F.col("status") != 200) | ~F.col("valid")
    reason = F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("malformed"))
    before_end = narrow.join(bounds_all, "fetch_id").where(
        F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))
    )
    failures = (
        before_end.where(failed)
        .groupBy("fetch_id")
        .agg(F.min(F.struct(F.col("page").alias("page"), reason.alias("reason"))).alias("_f"))
        .select("fetch_id", F.col("_f.page").alias("page"), F.col("_f.reason").alias("reason"))
    )
    taken = (
        distinct.join(bounds_all, "fetch_id")
        .where(F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
        .join(failures.select("fetch_id"), "fetch_id", "left_anti")
    )
    return Decoded(taken.select(*PAGE_COLUMNS, "body"), failures)


def ingest_pages(pages: DataFrame) -> Decoded:
    """Landed pages -> raw observation rows.

    A request is rejected whole if any of its pages has a non-200 status or an
    invalid body; its pages are reported with a reason. Other requests are
    read in page order up to the first end-of-data page. Output rows are keyed
    by (fetch_id, page, item) and carry the page's ``fetched_at``.
    """
    distinct = parse_pages(distinct_rows(pages)).drop("body")
    failed = (F.col("status") != 200) | ~F.col("valid")
    reason = F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("malformed"))
    bounds = distinct.groupBy("fetch_id").agg(
        F.max(failed).alias("_rejected"),
        F.min(F.when(F.col("is_end"), F.col("page"))).alias("end_page"),
    )
    # Parsed pages feed both outputs; keep them rather than parse twice.
    joined = distinct.join(bounds, "fetch_id").persist()
    quarantine = joined.where(F.col("_rejected")).select(
        *PAGE_COLUMNS, F.when(failed, reason).otherwise(F.lit("request")).alias("reason")
    )
    usable = joined.where(
        ~F.col("_rejected") & (F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
    )
    rows = explode_records(usable, lead=("fetch_id", "page", "fetched_at")).select(
        "fetch_id", "page", "item", "fetched_at", *RECORD_FIELDS
    )
    return Decoded(rows, quarantine, joined)


def decode_usable_pages(pages: DataFrame, keep: bool = False) -> Decoded:
    """Page by page: status-200 pages with a valid body give their records;
    every other page is set aside with a reason. No end-of-data cut and no
    request-level rejection (used on streams, where a request's pages may
    arrive in different micro-batches). With ``keep`` the parsed pages are
    persisted for reuse by both outputs; call ``release`` afterwards."""
    parsed = parse_pages(pages).drop("body")
    if keep:
        parsed = parsed.persist()
    usable = parsed.where((F.col("status") == 200) & F.col("valid"))
    rows = explode_records(usable, lead=("fetch_id", "page", "fetched_at")).select(
        "fetch_id", "page", "item", "fetched_at", *RECORD_FIELDS
    )
    reason = F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("malformed"))
    bad = parsed.where((F.col("status") != 200) | ~F.col("valid")).select(
        *PAGE_COLUMNS, reason.alias("reason")
    )
    return Decoded(rows, bad, parsed if keep else None)


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested struct columns into ``parent.child`` columns, one level
    per separator, keeping other columns as they are. Driven by the schema,
    so it needs no pass over the data."""

    def leaves(field, prefix):
        if isinstance(field.dataType, T.StructType):
            out = []
            for child in field.dataType.fields:
                out.extend(leaves(child, prefix + [child.name]))
            return out
        return [prefix]

    cols = []
    for field in df.schema.fields:
        for path in leaves(field, [field.name]):
            ref = F.col(path[0])
            for part in path[1:]:
                ref = ref.getField(part)
            cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)
