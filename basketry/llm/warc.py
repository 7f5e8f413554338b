"""Web archives as seekable Zstandard bundles.

Each task writes bundles of WARC records. Records are gathered into independent frames,
and a table of frame sizes at the end of the file lets readers jump, in the format of
Zstandard's seekable files, which ordinary readers decompress too. The index maps each
record to its bundle, its frame and its place in the frame.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import maybe_broadcast, stored

# Uncompressed bytes after which a frame is closed, and compressed ones after which a bundle is.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
# Payloads at least this long are stored once and referred to by their repetitions.
REVISIT_BYTES = 1000
SEEK_TABLE, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload``, ``payload_digest``, and ``refers_to`` for pages that repeat another.

    Of equal payloads the page with the largest id keeps its content. Only digests that
    occur more than once are joined, so most pages go through unchanged.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Projected first, so that the count reads ids and digests only.
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    repeated = (known.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("payload_digest")
                .agg(F.max("page_id").alias("_largest"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    repeated = stored(repeated)
    joined = known.join(maybe_broadcast(repeated, repeated.count()), "payload_digest", "left")
    return joined.select("page_id", "url", "payload", "payload_digest", F.expr(
        "CASE WHEN page_id IS DISTINCT FROM _largest THEN _largest END").alias("refers_to"))


def _record(page: dict) -> bytes:
    """One WARC record; a revisit has the HTTP head of its page but not the content."""
    revisit = page["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = head if revisit else head + page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"),  # the pages carry no time of their own
              ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, other = (fields.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
            "refers_to": int(other) if other else None,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder as a URI. Without a scheme it lies in Spark's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class _Bundle:
    """A bundle that is being written; ``rows`` are the index of closed frames not yet handed on."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _open(self.path)
        self.file, self.start, self.sizes, self.rows = system.open_output_stream(path, compression=None), 0, [], []
        self.records: list[tuple[int | None, bytes]] = []
        self.waiting = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append((page_id, record))
        self.waiting += len(record)
        if self.waiting >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if not self.records:
            return
        frame = zstandard.ZstdCompressor().compress(b"".join(r for _, r in self.records))
        at = 0
        for page_id, record in self.records:
            self.rows.append((page_id, self.path, self.start, len(frame), at, len(record)))
            at += len(record)
        self.file.write(frame)
        self.sizes.append((len(frame), at))
        self.start += len(frame)
        self.records, self.waiting = [], 0

    def close(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEK_MAGIC)
        self.file.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.file.close()


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as bundles under ``folder`` and return the index.

    The folder is a URI or path that all executors share. A null html is an empty payload.
    Every attempt of a task writes files of its own and only those of the successful one
    are in the index, so retries can't mix. ``INDEX`` lists the columns.
    """
    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in range(batch.num_rows):
                page = batch.slice(row, 1).to_pylist()[0]
                bundle = bundle or _Bundle(folder)
                bundle.add(page["page_id"], _record(page))
                full = bundle.start >= BUNDLE_BYTES
                if full:
                    bundle.close()
                if bundle.rows:  # once per frame, so that they don't pile up
                    yield _index(bundle.rows)
                    bundle.rows = []
                if full:
                    bundle = None
        if bundle:
            bundle.close()
            if bundle.rows:
                yield _index(bundle.rows)

    folder = _qualified(pages.sparkSession, folder)
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    return stored(mark_revisits(pages).mapInArrow(bundles, INDEX))


def _index(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in INDEX.split(", ")]
    kinds = [pa.string() if n == "bundle" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read(index: DataFrame) -> DataFrame:
    """The records that rows of the index point to, with the columns of ``RECORDS``.

    Reads only the frames needed, and each once if the rows are in the index's order. A
    revisit has no payload; ``refers_to`` says which page has it.
    """
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = frame = file = data = None
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    if file:
                        file.close()
                    system, path = _open(row["bundle"])
                    bundle, frame, file = row["bundle"], None, system.open_input_file(path)
                if row["frame_start"] != frame:
                    frame = row["frame_start"]
                    file.seek(frame)
                    data = zstandard.ZstdDecompressor().decompress(file.read(row["frame_bytes"]))
                found.append(_parse(data[row["record_start"]:row["record_start"] + row["record_bytes"]]))
                held += row["record_bytes"]
                if held >= 16 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pydict({n: pa.array([f[n] for f in found], kinds.get(n, pa.string())) for n in names})
                    found, held = [], 0
            if found:
                yield pa.RecordBatch.from_pydict({n: pa.array([f[n] for f in found], kinds.get(n, pa.string())) for n in names})
        if file:
            file.close()

    return index.mapInArrow(records, RECORDS)
