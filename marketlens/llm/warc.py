"""Web archives: writes pages as WARC records and reads archives back in parallel.

Archives are gzip files with one member per record, so any of them can be read from
the middle. A task takes a byte range, looks for gzip's magic bytes and decodes the
first bytes at each find; only a member that opens with a complete WARC header counts.
A record belongs to the range it starts in, however far it reaches beyond it.

Pages with equal payloads are stored once: the one of the smallest id is the response
and the others are revisits that refer to it and hold no payload.

Defined results: a null payload is empty; equal payloads below ``dedup_bytes`` and rows
that repeat the smallest id are all responses; null ids sort last and are read back as
null; bytes between members are skipped; an archive that ends within a record fails.
"""

from __future__ import annotations

import datetime
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import storage

MAGIC = b"\x1f\x8b\x08"
DEDUP_BYTES = 100
TASKS_PER_CORE = 20
SPLIT_BYTES = 16 << 20
BATCH_BYTES = 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def _urn(record_id: str | None) -> str:
    return f"<urn:record:{quote(record_id or '', safe='')}>"


def _record(row: dict, date: str) -> bytes:
    """One record as a gzip member."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_urn(row['record_id'])}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(row['uri'], safe=':/?#[]@!$&()*+,;=%~')}"] if row["uri"] else []),
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        *([f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_urn(row['refers_to'])}"] if revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, *, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", dedup_bytes: int = DEDUP_BYTES
) -> DataFrame:
    """Writes a record for every row below ``folder`` (a URI all executors reach); returns ``path`` and ``size`` of the files.

    Each attempt of a task writes a file of its own, and only files of finished tasks are listed.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    large = rows.where(F.col("payload_bytes") >= dedup_bytes)
    first = large.groupBy("payload_digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(first, "payload_digest", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inner = _store(folder)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None and len(batch):
                files.create_dir(inner, recursive=True)
                out = files.open_output_stream(f"{inner}/{name}", compression=None)
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    member = _record(row, date)
                    out.write(member)
                    size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["path", "size"])

    chosen = joined.select(F.col("id").cast("string").alias("record_id"), "uri", refers_to.alias("refers_to"), "payload", "payload_bytes", "payload_digest")
    return storage.written(chosen.mapInArrow(write, "path string, size long"), "archives")


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record_id(urn: str | None) -> str | None:
    return unquote(urn.removeprefix("<urn:record:").removesuffix(">")) or None if urn else None


class RangeReader:
    """Reads the members that start in a byte range of an archive."""

    def __init__(self, path: str, start: int, end: int, step: int = 1 << 20):
        files, inner = _store(path)
        self.file, self.path, self.end, self.step = files.open_input_file(inner), path, end, step
        self.at, self.data = start, b""

    def _more(self) -> bool:
        new = self.file.read_at(self.step, self.at + len(self.data)) if self.at + len(self.data) < self.file.size() else b""
        self.data += new
        return bool(new)

    def _skip(self, n: int) -> None:
        self.at, self.data = self.at + n, self.data[n:]

    def members(self) -> Iterator[bytes]:
        """Content of each member that opens with a WARC header."""
        while self.at < self.end:
            found = self.data.find(MAGIC)
            if found < 0:
                # The magic bytes may lie across the end of what has been read.
                self._skip(max(0, len(self.data) - len(MAGIC) + 1))
                if not self._more():
                    return
                continue
            self._skip(found)
            if self.at >= self.end:
                return
            content = self._decode()
            if content is None:
                self._skip(1)
            else:
                yield content

    def _decode(self) -> bytes | None:
        """The member at the current position, or None if the bytes there don't open a WARC record."""
        unpacker, parts, opened, used = zlib.decompressobj(31), [], False, 0
        while not unpacker.eof:
            if used == len(self.data) and not self._more():
                if opened:
                    raise EOFError(f"{self.path} ends within the record at byte {self.at}")
                return None
            piece = self.data[used : used + (4096 if not opened else self.step)]
            try:
                parts.append(unpacker.decompress(piece))
            except zlib.error:
                if opened:
                    raise
                return None
            used += len(piece) - len(unpacker.unused_data)
            if not opened:
                head = b"".join(parts)
                if not head.startswith(b"WARC/"[: len(head)]) or (unpacker.eof and b"\r\n\r\n" not in head):
                    return None
                opened = b"\r\n\r\n" in head
        self._skip(used)
        return b"".join(parts)


def _parsed(content: bytes) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": _record_id(fields.get("warc-record-id")),
        "record_type": fields["warc-type"],
        "uri": fields.get("warc-target-uri"),
        "refers_to": _record_id(fields.get("warc-refers-to")),
        "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
    }


def read_archives(archives: DataFrame, *, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the archives given by ``path`` and ``size``. Revisits have the size and digest of the payload they refer to."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = archives.select("path", F.explode(starts).alias("start")).withColumn("end", F.col("start") + split_bytes)
    schema = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[t]) for n, t in (f.split() for f in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                for content in RangeReader(r["path"], r["start"], r["end"]).members():
                    rows.append(_parsed(content))
                    size += len(content)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # With a number of partitions, adaptive execution doesn't merge these small rows into a few tasks.
    tasks = min(ranges.count(), TASKS_PER_CORE * archives.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(max(1, tasks), "path", "start").mapInArrow(read, RECORDS)


def run_warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every page to archives in the shared folder and reports what reading them back gives."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    folder = storage.shared_path(spark, "warc")
    records = read_archives(write_archives(pages, folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"))
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha2("payload", 256))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
