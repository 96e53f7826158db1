"""Web archives: WARC files, and one index over the captures in them.

Pages are written as WARC records. Equal payloads are stored once; the other captures
become revisit records that refer to the stored one. A record ends with an empty
line, so Spark's text writer produces valid archives with that as its line separator.

The index is built by external merging. Every archive yields one run of captures,
sorted by URL key and time. Captures are then dealt into ranges of that order, and in
each range a loser tree merges the runs. A range holds a bounded share of the captures
even when one URL has most of them, since the time is part of the order.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.tables import if_small
from yearpanel.session import Workspace
from yearpanel.sources.tables import table_path

#: Payloads under this many bytes are always stored.
REVISIT_BYTES = 1_000
#: Records per archive, so that a task can hold one.
ARCHIVE_RECORDS = 10_000
#: Captures per range of the merged index.
RANGE_CAPTURES = 50_000
_EOL = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a record per page into gzipped archives in a new folder.

    ``pages`` has ``page_id``, ``url``, ``html`` and, if known, ``captured_at`` (timestamp);
    other columns are ignored. A page without a time gets the start of 1970. Null html
    is an empty payload, a null URL an empty one. Of equal payloads of ``REVISIT_BYTES``
    or more, the rows with the largest ``page_id`` are stored. Rows with a null
    ``page_id`` are stored as they are.
    """
    time = F.col("captured_at").cast("timestamp") if "captured_at" in pages.columns else F.lit(None).cast("timestamp")
    html = F.coalesce("html", F.lit(""))
    records = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A").alias("url"),
        html.alias("html"),
        F.date_format(F.coalesce(time, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.octet_length(html).alias("bytes"),
        F.sha1(F.encode(html, "UTF-8")).alias("digest"),
    )
    space = Workspace(pages.sparkSession)
    large = records.where((F.col("bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    kept.where("n > 1").select("digest", "kept").write.parquet(space.path("kept"))
    kept = if_small(pages.sparkSession.read.parquet(space.path("kept")))
    marked = records.join(kept, "digest", "left")
    again = F.coalesce((F.col("bytes") >= REVISIT_BYTES) & (F.col("page_id") != F.col("kept")), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}Content-Length: "),
        "bytes",
        F.lit(_EOL * 2),
    )
    header = [
        F.when(again, F.lit(f"WARC/1.1{_EOL}WARC-Type: revisit")).otherwise(F.lit(f"WARC/1.1{_EOL}WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(
            again,
            F.concat(F.lit("WARC-Refers-To: <urn:capture:"), "kept", F.lit(f">{_EOL}WARC-Profile: {_REVISIT}")),
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(again, 0).otherwise(F.col("bytes"))),
    ]
    record = F.concat(
        F.concat_ws(_EOL, *header), F.lit(_EOL * 2), "http", F.when(again, F.lit("")).otherwise(F.col("html"))
    )
    (
        marked.withColumn("http", http)
        .select(record.alias("record"))
        .write.option("lineSep", _EOL * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ARCHIVE_RECORDS)
        .text(folder)
    )


def records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes, int]]:
    """Records of a gzipped archive: WARC header, HTTP header, payload, and where the
    record starts in the unpacked archive."""
    raw = zlib.decompress(content, wbits=31)
    at = 0
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        warc = _header(raw[at:end])
        block = raw[end + 4 : end + 4 + int(warc["content-length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield warc, _header(http), payload, at
        at = end + 4 + len(block) + 4


def _header(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8").split(_EOL)[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def url_key(url: str) -> str:
    """Sort key that keeps a site's pages together: host labels from the right, then
    path and query. Scheme, port and fragment don't count."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


_CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string,"
    " record_type string, refers_to long"
)


def _read_runs(batches):
    """Each archive's captures as a sorted run. Digests of stored payloads are worked
    out again."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            run = []
            for warc, http, payload, at in records(content):
                stored = warc["warc-type"] == "response"
                target, refers = warc["warc-target-uri"], warc.get("warc-refers-to", "")
                run.append(
                    (
                        url_key(target),
                        warc["warc-date"],
                        _number(warc["warc-record-id"]),
                        target,
                        len(payload) if stored else int(http["content-length"]),
                        hashlib.sha1(payload).hexdigest() if stored else warc["warc-payload-digest"][5:],
                        warc["warc-type"],
                        _number(refers),
                        path,
                        at,
                    )
                )
            run.sort(key=_order)
            frame = pd.DataFrame(run, columns=_names(f"{_CAPTURE}, archive string, record_start long"))
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def _number(urn: str) -> int | None:
    digits = urn.removeprefix("<urn:capture:").removesuffix(">")
    return int(digits) if digits else None


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def _order(capture) -> tuple:
    """Order of captures: URL key, time, page id (null first)."""
    page = capture[2]
    return capture[0], capture[1], page is not None and not pd.isna(page), page if not pd.isna(page) else 0


def merge(runs: list[list], key) -> Iterator:
    """Merges sorted runs with a loser tree: each inner node keeps the run that lost
    there, so the next smallest item needs one comparison per level."""
    k = len(runs)
    if not k:
        return
    heads, places = [key(run[0]) if run else None for run in runs], [0] * k

    def wins(a: int, b: int) -> bool:
        if a < 0 or b < 0:
            return b < 0
        return heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))

    losers = [-1] * k

    def build(node: int) -> int:
        if node >= k:
            return node - k
        left, right = build(2 * node), build(2 * node + 1)
        winner, losers[node] = (left, right) if wins(left, right) else (right, left)
        return winner

    winner = build(1) if k > 1 else 0
    while heads[winner] is not None:
        run = runs[winner]
        yield run[places[winner]]
        places[winner] += 1
        heads[winner] = key(run[places[winner]]) if places[winner] < len(run) else None
        node = (winner + k) // 2
        while node:
            if wins(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches):
    """One range of the index: the runs' parts in it, merged."""
    runs: dict[str, list] = {}
    columns = None
    for batch in batches:
        columns = list(batch.columns)
        for row in batch.itertuples(index=False, name=None):
            runs.setdefault(row[columns.index("archive")], []).append(row)
    if columns:
        for run in runs.values():
            run.sort(key=_order)  # parts of a run can arrive in any order
        merged = pd.DataFrame(list(merge(list(runs.values()), _order)), columns=columns)
        yield merged.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives in a folder, in the order of URL key, time and page id.

    Returns ``url_key``, ``captured_at``, ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` (SHA-1), ``record_type``, ``refers_to``, ``archive``, ``record_start`` and
    ``place``, which grows along the order. A folder without records gives no rows.
    """
    schema = f"{_CAPTURE}, archive string, record_start long"
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = Workspace(spark).path("runs")
    files.mapInPandas(_read_runs, schema).write.parquet(runs)
    captures = spark.read.parquet(runs)
    ranges = max(1, -(-captures.count() // RANGE_CAPTURES))
    dealt = captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
    return dealt.mapInPandas(_merge_range, schema).withColumn("place", F.monotonically_increasing_id())


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and reads them back through the index."""
    folder = Workspace(spark).path("archives")
    write_archives(spark.read.parquet(table_path(root, "pages")), folder)
    index = read_index(spark, folder)
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "place"
    )
