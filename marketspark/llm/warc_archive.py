"""Web archives: pages written as WARC records, read back, and indexed as capture histories."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.partitioning import shuffle_partitions
from marketspark.llm.text import stored
from marketspark.session import scratch_path
from marketspark.sources.tables import read_table

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Bounds the size of an archive file, which is read as a whole.
RECORDS_PER_FILE = 20_000
#: Payloads whose responses every task knows; the others are looked up by a join.
FREQUENT = 100_000
LINE = "\r\n"
RECORD_END = LINE + LINE
INDEX = pa.schema([("run", pa.string()), ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64())])
INDEX_TYPES = ("run string, url_key string, captured_at string, page_id bigint, payload_bytes bigint, "
               "payload_digest string, record_type string, refers_to bigint")


def with_responses(rows: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Adds ``response_id`` and ``revisit`` to ``rows(page_id, url, captured_at, digest, bytes, html)``.

    The response of a payload is its row with the largest ``page_id``, then
    URL and time. Rows that repeat it whole are counted, one of them stays a
    response, and the others become revisits. Only digests are compared to
    find out. The ``frequent`` commonest payloads are then marked by a
    broadcast, so pages that fill much of a crawl are never shuffled to one task.
    """
    identity = ["page_id", "url", "captured_at"]
    copies = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest", *identity).agg(F.count("*").alias("times"))
    table = stored(copies.groupBy("digest").agg(F.max(F.struct(*identity, "times")).alias("response"), F.sum("times").alias("copies"))
                   .where("copies > 1"))
    common = table.orderBy(F.desc("copies"), "digest").limit(frequent).drop("copies")
    marked = rows.join(F.broadcast(common), "digest", "left")
    if table.count() > frequent:
        # Rows that need no other match get a key of their own, which spreads them.
        settled = F.col("response").isNotNull() | (F.col("bytes") < REVISIT_BYTES)
        key = F.when(settled, F.concat(F.lit("-"), F.rand(1).cast("string"))).otherwise(F.col("digest"))
        others = table.join(F.broadcast(common), "digest", "left_anti").select(F.col("digest").alias("key"), F.col("response").alias("other"))
        marked = (marked.withColumn("key", key).join(others, "key", "left")
                  .withColumn("response", F.coalesce("response", "other")).drop("key", "other"))
    is_response = F.lit(True)
    for name in identity:
        is_response = is_response & F.col(name).eqNullSafe(F.col("response")[name])
    repeated = F.coalesce(is_response & (F.col("response.times") > 1), F.lit(False))
    revisit = F.col("response").isNotNull() & ~is_response

    def shown(part: DataFrame, revisits: Column) -> DataFrame:
        return part.select(*rows.columns, F.col("response.page_id").alias("response_id"), revisits.alias("revisit"))

    if table.where("response.times > 1").isEmpty():
        return shown(marked, revisit)
    # Equal rows are counted before they are shuffled.
    groups = marked.where(repeated).groupBy("digest", "bytes", *identity, "response").agg(F.first("html").alias("html"), F.count("*").alias("n"))
    first = groups.select("*", F.lit(1).alias("copy"))
    again = groups.withColumn("html", F.lit("")).select("*", F.explode(F.sequence(F.lit(2), F.col("n").cast("int"))).alias("copy"))
    return shown(marked.where(~repeated), revisit).unionByName(shown(first.unionByName(again), F.col("copy") > 1))


def write_archives(pages: DataFrame, path: str, frequent: int = FREQUENT) -> None:
    """Write ``pages(page_id, url, html, captured_at)`` as gzipped WARC files under ``path``.

    Of equal payloads of at least 1000 bytes, the one with the largest
    ``page_id`` is a response and the others revisit it, also where a whole row
    is repeated or has no ``page_id``. Null pages are empty; an empty table
    gives archives without records. White space in a URL is escaped, as it
    would break the header.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), "captured_at",
                        F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    rows = with_responses(rows, frequent)

    def header(name: str, *value: Column | str) -> Column:
        parts = [F.lit(part) if isinstance(part, str) else F.coalesce(part.cast("string"), F.lit("")) for part in value]
        return F.concat(F.lit(f"{name}: "), *parts, F.lit(LINE))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + LINE), header("Content-Type", "text/html; charset=UTF-8"),
                    header("Content-Length", F.col("bytes")), F.lit(LINE))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "html"))
    revisits = F.concat(
        header("WARC-Refers-To", "<urn:page:", F.col("response_id"), ">"),
        header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    record = F.concat(
        F.lit("WARC/1.1" + LINE), header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        header("WARC-Record-ID", "<urn:page:", F.col("page_id"), ">"),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(F.col("revisit"), revisits).otherwise(""),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block)), F.lit(LINE), block)
    # Each record ends with two line breaks, which the text writer adds.
    (rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one."""
    found = {}
    while line := stream.readline().decode().rstrip(LINE):
        name, _, value = line.partition(": ")
        found[name] = value
    return found


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of every record of one gzipped archive."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while stream.readline():
            warc = headers(stream)
            block = io.BytesIO(stream.read(int(warc["Content-Length"])))
            stream.read(len(RECORD_END))
            block.readline()
            yield warc, headers(block), block.read()


def url_key(url: str) -> str:
    """The URL with its host reversed and without scheme, so that a site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def order(entry: dict[str, Any]) -> tuple[str, str, int]:
    return entry["url_key"], entry["captured_at"], -1 if entry["page_id"] is None else entry["page_id"]


def index_archive(path: str, archive: bytes) -> list[dict[str, Any]]:
    """The captures of one archive, sorted: one run of the index."""
    entries = []
    for warc, http, payload in read_records(archive):
        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if warc["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {path}")
        entries.append({"run": path, "url_key": url_key(warc["WARC-Target-URI"]), "captured_at": warc["WARC-Date"],
                        "page_id": page_number(warc["WARC-Record-ID"]), "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": digest, "record_type": warc["WARC-Type"],
                        "refers_to": page_number(warc.get("WARC-Refers-To"))})
    return sorted(entries, key=order)


def merge_runs(runs: list[Iterable[dict[str, Any]]]) -> Iterator[dict[str, Any]]:
    """Merge sorted runs with a loser tree: one comparison per level and entry.

    ``losers[n]`` holds the run that lost at inner node ``n``; the winner of
    all goes out, and its run's next entry plays against the losers above.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    done = ("\U0010FFFF",)
    keys = [done if head is None else order(head) for head in heads]
    size = len(sources)
    losers: list[int] = [-1] * size
    winner = -1
    for run in range(size):  # every run climbs until it meets an empty node
        node, winner = (run + size) // 2, run
        while node and losers[node] >= 0:
            if (keys[losers[node]], losers[node]) < (keys[winner], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        if node:
            losers[node] = winner
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        keys[winner] = done if heads[winner] is None else order(heads[winner])
        node = (winner + size) // 2
        while node:
            if (keys[losers[node]], losers[node]) < (keys[winner], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, ordered by URL key, time and page.

    Columns: ``url_key, captured_at, page_id, payload_bytes, payload_digest,
    record_type, refers_to``. Each archive gives a sorted run. Ranges of the
    index, cut by URL and time so that one much-captured URL fills several,
    are merged in parallel; read in partition order, they are one history.
    There are at least as many ranges as archives, so a range holds about as
    many captures as one archive, however large the crawl.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                yield pa.RecordBatch.from_pylist(index_archive(name.as_py(), content.as_py()), INDEX)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [entry for batch in batches for entry in batch.to_pylist()]
        merged = merge_runs([list(run) for _, run in groupby(entries, key=lambda entry: entry["run"])])
        while part := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_pylist(part, INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    keys = ["url_key", "captured_at", "page_id"]
    ranges = max(shuffle_partitions(files), files.select("path").count())
    return (files.mapInArrow(runs, INDEX_TYPES).repartitionByRange(ranges, *keys)
            .sortWithinPartitions("run", *keys).mapInArrow(merge, INDEX_TYPES).drop("run"))


def run_archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages archived and read back. Page ids follow the crawl and stand for its seconds."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages")
                   .withColumn("captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))), path)
    return capture_index(spark, path)
