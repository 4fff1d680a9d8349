"""WARC archives: writing, indexing and reading back selected records.

Archives are indexed first: one pass over each file notes every record's
offset, length, URL and payload digest without keeping payloads. Reading then
touches only the selected records: their byte ranges are sorted by offset,
ranges that lie close together are joined into one read, and each record is
cut out of it. Files are opened through ``pyarrow.fs``, so the archive folder
may be any store that executors share.

Each archive is a ``.warc.gz`` file with one gzip member per record. A record
whose payload equals that of another record, and has at least
``REVISIT_BYTES`` bytes, is written without its payload as a ``revisit`` of
the record with the largest id. NULL payloads and URLs are written as empty,
and NULL ids as an empty name; such records never are the one that others repeat,
unless no equal record has an id: then all are written in full.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.session import shared_dir, ship_package

REVISIT_BYTES = 1000
READ_BYTES = 4 << 20  # most that one joined read takes in, unless one record is longer
GAP_BYTES = 64 << 10  # ranges closer than this are read together
TASK_BYTES = 64 << 20  # archive bytes that a task reads, when there are more than cores need
RECORD_DATE = "2026-01-01T00:00:00Z"

INDEX_SCHEMA = (
    "file string, offset long, length long, record_id long, record_type string, url string, "
    "digest string, payload_bytes long, refers_to long"
)
PAYLOAD_SCHEMA = "record_id long, record_type string, refers_to long, digest string, payload_bytes long, payload binary"
ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch, which keeps ids whole next to missing ones."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    arrays = [pa.array(list(column), ARROW_TYPES[kind]) for column, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _field(text: str) -> str:
    """A header value on one line."""
    return " ".join((text or "").split())


def record_bytes(
    record_id: int | None, url: str, record_type: str, refers_to: int | None, digest: str, payload_bytes: int, payload: bytes
) -> bytes:
    """One WARC record; a revisit gives the digest and size of the payload it leaves out."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>",
        f"WARC-Target-URI: {_field(url)}",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {payload_bytes}",
        "Content-Type: text/html",
        f"Content-Length: {len(payload)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:record:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return ("\r\n".join(head) + "\r\n\r\n").encode("utf-8", "replace") + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    return fields, rest[: int(fields["content-length"])]


def _id(urn: str | None) -> int | None:
    digits = urn.rsplit(":", 1)[1].rstrip(">") if urn else ""
    return int(digits) if digits else None


def with_record_types(records: DataFrame) -> DataFrame:
    """Adds digest, payload_bytes, record_type and refers_to to (record_id, url, payload).

    Payloads stay where they are: only digests are grouped (combined before
    the shuffle), and only digests that occur twice or more come back.
    """
    shared_dir(records.sparkSession)
    hashed = records.withColumn("digest", F.sha1("payload")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    kept = (
        hashed.filter(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("record_id").alias("keeper"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "keeper")
    )
    # Written out, so that both join inputs come straight from a shuffle and
    # a digest that many pages share can be split over several tasks.
    kept = kept.checkpoint()
    again = F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("record_id"))
    return hashed.join(kept, "digest", "left").select(
        "record_id",
        "url",
        "payload",
        "digest",
        "payload_bytes",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("keeper")).alias("refers_to"),
    )


def write_archives(spark: SparkSession, records: DataFrame, folder: str) -> list[str]:
    """Write (record_id, url, payload) rows as archives; returns the files that hold them.

    Every task attempt writes a file of its own name, and only the files of
    attempts that succeeded are returned, so a task that is run again after
    its executor was lost leaves no record twice.
    """
    ship_package(spark)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in batches:
            for k in range(batch.num_rows):  # one payload at a time as a Python object
                row = {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                if row["record_type"] == "revisit":
                    row["payload"] = b""
                record = record_bytes(**row)
                member = zlib.compressobj(3, zlib.DEFLATED, 31)
                out.write(member.compress(record) + member.flush())
        if out is not None:
            out.close()
            yield _batch([(f"{folder}/{name}",)], "file string")

    written = with_record_types(records).mapInArrow(write, "file string")
    return [row.file for row in written.collect()]


def _members(stream, block: int = 1 << 20) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each gzip member of a file, read in blocks."""
    offset, used, parts, unzip = 0, 0, [], zlib.decompressobj(31)
    data = stream.read(block)
    while data:
        parts.append(unzip.decompress(data))
        if unzip.eof:
            used += len(data) - len(unzip.unused_data)
            yield offset, used, b"".join(parts)
            offset, data = offset + used, unzip.unused_data
            used, parts, unzip = 0, [], zlib.decompressobj(31)
            data = data or stream.read(block)
        else:
            used += len(data)
            data = stream.read(block)


def index_archives(spark: SparkSession, files: list[str]) -> DataFrame:
    """One row per record: where it lies, what it is, and its URL and digest."""
    ship_package(spark)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file"].to_pylist():
                store, path = _open(uri)
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for offset, length, data in _members(stream):
                        f, _ = parse_record(data)
                        rows.append((
                            uri, offset, length, _id(f["warc-record-id"]), f["warc-type"], f.get("warc-target-uri", ""),
                            f["warc-payload-digest"].removeprefix("sha1:"), int(f["warc-payload-length"]),
                            _id(f.get("warc-refers-to")),
                        ))
                        if len(rows) >= 10_000:
                            yield _batch(rows, INDEX_SCHEMA)
                            rows = []
                yield _batch(rows, INDEX_SCHEMA)

    names = spark.createDataFrame([(f,) for f in files], "file string")
    return names.repartition(max(1, len(files)), "file").mapInArrow(scan, INDEX_SCHEMA)


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) ranges joined into reads: (start, end, ranges inside)."""
    held: list[tuple[int, int]] = []
    for offset, length in sorted(ranges):
        end = held[-1][0] + held[-1][1] if held else 0
        if held and (offset - end > GAP_BYTES or offset + length - held[0][0] > READ_BYTES):
            yield held[0][0], end, held
            held = []
        held.append((offset, length))
    if held:
        yield held[0][0], held[-1][0] + held[-1][1], held


def read_records(spark: SparkSession, index: DataFrame) -> DataFrame:
    """The records that ``index`` (or any selection of its rows) points to.

    Index rows are dealt out by ranges of (file, offset), so each task reads
    neighbouring records of few files, in order. The number of tasks follows
    the bytes to read, not the much smaller index. Revisits come without
    payload; ``payload_bytes`` is the size of the one that they repeat.
    """
    ship_package(spark)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, group in groupby(zip(*batch.to_pydict().values(), strict=True), key=lambda row: row[0]):
                store, path = _open(uri)
                with store.open_input_file(path) as source:
                    for start, end, inside in joined_ranges([row[1:] for row in group]):
                        block = source.read_at(end - start, start)
                        rows = []
                        for offset, length in inside:
                            f, payload = parse_record(zlib.decompress(block[offset - start : offset - start + length], 31))
                            digest = f["warc-payload-digest"].removeprefix("sha1:")
                            if f["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                                raise ValueError(f"damaged record at {uri}:{offset}")
                            size = len(payload) if f["warc-type"] == "response" else int(f["warc-payload-length"])
                            refers_to = _id(f.get("warc-refers-to"))
                            rows.append((_id(f["warc-record-id"]), f["warc-type"], refers_to, digest, size, payload))
                        yield _batch(rows, PAYLOAD_SCHEMA)

    spans = index.select("file", "offset", "length")
    stored = spans.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))
    dealt = spans.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read, PAYLOAD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, then read all records back through the index.

    Responses report the size and digest of the payload that was read;
    revisits report those their record carries for the payload they repeat.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        F.col("page_id").alias("record_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    root = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    index_path = f"{root}/index"
    index_archives(spark, write_archives(spark, pages, f"{root}/warc")).write.parquet(index_path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_path)
    return read_records(spark, index).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
