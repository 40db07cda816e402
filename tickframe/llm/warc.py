"""Web archives written and read as a table of chunks.

A payload longer than a chunk is several rows (record, chunk number, bytes) on
its way into an archive and out of it, and digests are carried from chunk to
chunk, so no task ever holds a whole record besides the cell it came in.

Archives are WARC 1.1 files with one gzip member per record. Tasks write them
under names of their own in the shared folder; only the files of tasks that
succeeded are listed in the manifest, so retried tasks leave no duplicates.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize, run_dir

CHUNK = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORDS = ("record_id bigint, record_type string, refers_to bigint, url string, payload_bytes bigint, payload_digest string, "
            "chunk int, chunks int, bytes binary, digest string")


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", shortest: int = 100) -> DataFrame:
    """One row per record to write: which payloads are stored and which records refer to an earlier one.

    Of the records with equal payloads of at least ``shortest`` bytes the one with the
    smallest key stores it (``response``), the others ``revisit`` it. Null payloads are
    empty and null addresses too. The payload of a revisit is left out.
    """
    body = F.coalesce(F.col(f"`{payload}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{key}`").cast("bigint").alias("record_id"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"),
                        F.sha2(body, 256).alias("payload_digest"), F.octet_length(body).cast("bigint").alias("payload_bytes"), body.alias("body"))
    copies = materialize(
        rows.filter(F.col("payload_bytes") >= shortest).groupBy("payload_digest")
        .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    again = F.col("first").isNotNull() & (F.col("record_id") != F.col("first"))
    return rows.join(copies, "payload_digest", "left").select(
        "record_id", F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to"),
        "url", "payload_bytes", "payload_digest", F.when(~again, F.col("body")).otherwise(F.lit(b"")).alias("body"))


def chunk_rows(records: DataFrame, size: int = CHUNK) -> DataFrame:
    """The records of :func:`plan_records` with their payloads cut into chunks, in order; an empty payload is one chunk."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / size)).cast("int")
    return (records.withColumn("chunks", count).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("bytes", F.substring("body", F.col("chunk") * size + 1, F.lit(size))).drop("body"))


def _name(record: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=record % (1 << 128))}>"


def _record(name: str) -> int:
    number = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 128) if number >> 127 else number


def _header(r: dict) -> bytes:
    revisit = r["record_type"] == "revisit"
    fields = [("WARC-Type", r["record_type"]), ("WARC-Record-ID", _name(r["record_id"])), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", re.sub(r"\s", lambda m: quote(m[0]), r["url"])), ("WARC-Payload-Digest", f"sha256:{r['payload_digest']}"),
              ("Payload-Length", r["payload_bytes"])]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", _name(r["refers_to"]))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(_HTTP) + (0 if revisit else r["payload_bytes"]))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n"


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows to archives, one per task, and return the manifest (``path``, ``records``).

    The chunks of a record must follow each other within a partition, as
    :func:`chunk_rows` leaves them.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)
        name, records, out, member = f"{uuid.uuid4().hex}.warc.gz", 0, None, None
        for batch in batches:
            for r in batch.to_pylist():
                out = out or store.open_output_stream(f"{at}/{name}", compression=None)
                if r["chunk"] == 0:
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(member.compress(_header(r) + _HTTP))
                    records += 1
                out.write(member.compress(r["bytes"]))
                if r["chunk"] == r["chunks"] - 1:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return materialize(chunks.mapInArrow(write, "path string, records bigint"), "archive-manifest")


class _Members:
    """The unpacked bytes of a file of gzip members, read a little at a time."""

    def __init__(self, stream) -> None:
        self.stream, self.packed, self.ready, self.member = stream, b"", b"", None

    def more(self) -> bool:
        self.packed = self.packed or self.stream.read(CHUNK // 4)
        if not self.packed and self.member is None:
            return False
        self.member, ended = self.member or zlib.decompressobj(31), not self.packed
        found = self.member.decompress(self.packed, CHUNK)
        self.ready, self.packed = self.ready + found, self.member.unconsumed_tail
        if self.member.eof:
            self.packed, self.member = self.member.unused_data, None
        elif ended and not found:
            raise EOFError("the archive ends within a record")
        return True

    def until(self, mark: bytes) -> bytes | None:
        while mark not in self.ready:
            if not self.more():
                return None
        found, self.ready = self.ready.split(mark, 1)
        return found

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise EOFError("the archive ends within a record")
        found, self.ready = self.ready[:size], self.ready[size:]
        return found


def _read_records(stream, size: int) -> Iterator[dict]:
    members = _Members(stream)
    while (head := members.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        rest = int(fields["Content-Length"]) - len(members.until(b"\r\n\r\n")) - 4
        digest, chunks = hashlib.sha256(), max(1, -(-rest // size))
        refers = fields.get("WARC-Refers-To")
        for chunk in range(chunks):
            data = members.take(min(size, rest))
            rest -= len(data)
            digest.update(data)
            yield {"record_id": _record(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "refers_to": refers and _record(refers),
                   "url": fields["WARC-Target-URI"], "payload_bytes": int(fields["Payload-Length"]),
                   "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                   "chunk": chunk, "chunks": chunks, "bytes": data, "digest": digest.hexdigest()}
        members.take(4)


def read_archives(manifest: DataFrame, size: int = CHUNK) -> DataFrame:
    """The archives' records as chunk rows, with ``digest``, the SHA-256 of the stored payload up to and with that chunk."""
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("chunk", pa.int32()), ("chunks", pa.int32()),
                        ("bytes", pa.binary()), ("digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for row in _read_records(stream, size):
                        rows.append(row)
                        held += len(row["bytes"]) + 500
                        if held > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.select("path").repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(read, _RECORDS)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the session's shared folder."""
    path = run_dir(pages.sparkSession, "archives")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
