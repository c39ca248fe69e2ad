"""Indexed web archives: written with an index, read back by byte range.

Every record is a gzip member of its own in a WARC file, and the index keeps its
file, offset, length, URL and digest.  A reader takes the index rows that it
wants, in the order of the files, joins neighbouring ranges into one read, and
never opens the rest.

Tasks write one archive each below a folder that all executors share.  A task
that runs again writes a new file; only the file of the attempt that counts is
in the index.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import read_table, saved
from streamfold.session import scratch_path

#: Shorter payloads are always stored, however often they repeat.
LEAST_SHARED_BYTES = 1000
#: Bytes of archives that one task reads, about.
TASK_BYTES = 1 << 26
#: Ranges closer than this are read together, up to the second number of bytes.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "file string, offset long, length long, url string, digest string"
_RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload binary"


def _record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, html: str | None) -> bytes:
    """One WARC record, compressed."""
    block = b"" if refers_to is not None else _HTTP + (html or "").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        # A line break in a URL would end the header.
        "WARC-Target-URI": None if url is None else url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def _parsed(record: bytes) -> dict:
    """Columns of a compressed record, its digest taken from the payload where it has one."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    url = fields.get("WARC-Target-URI")
    kind, payload = fields["WARC-Type"], None
    if kind == "response":
        payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return {
        "page_id": page("WARC-Record-ID"),
        "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "record_type": kind,
        "refers_to": page("WARC-Refers-To"),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if payload is None else hashlib.sha1(payload).hexdigest(),
        "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files in ``folder``; return the index.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with
    the largest ``page_id`` is a response and the others are revisits of it.
    Rows that repeat that largest id are responses too, and so are equal pages
    that all lack an id.  A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    long_ = rows.where(F.octet_length(html) >= least_shared)
    shared = long_.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.select("page_id", "url", "digest", refers.alias("refers_to"), F.when(refers.isNull(), F.col("html")).alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(path)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                record = _record(row["page_id"], row["url"], row["digest"], row["refers_to"], row["html"])
                out.write(record)
                index.append((name, offset, len(record), row["url"], row["digest"]))
                offset += len(record)
            columns = list(zip(*index)) or [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "offset", "length", "url", "digest"])
        if out is not None:
            out.close()

    return saved(rows.mapInArrow(write, _INDEX), "warc-index")


def joined_ranges(rows: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Group sorted ``(offset, length)`` ranges into reads ``(start, end, ranges)``."""
    group: list[tuple[int, int]] = []
    for offset, length in rows:
        if group and (offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
            yield group[0][0], sum(group[-1]), group
            group = []
        group.append((offset, length))
    if group:
        yield group[0][0], sum(group[-1]), group


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index(file, offset, length)`` name.

    Columns: ``page_id, url, record_type, refers_to, digest`` (SHA-1 of the
    payload, lower-case hex) and ``payload`` (null for a revisit).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        names = [x.split()[0] for x in _RECORD.split(", ")]
        kinds = pa.schema(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())))
        for batch in batches:
            files = batch["file"].to_pylist()
            ranges = list(zip(batch["offset"].to_pylist(), batch["length"].to_pylist()))
            at = 0
            while at < len(files):
                end = at
                while end < len(files) and files[end] == files[at]:
                    end += 1
                with system.open_input_file(f"{path}/{files[at]}") as file:
                    for start, stop, group in joined_ranges(ranges[at:end]):
                        data = file.read_at(stop - start, start)
                        found = [_parsed(data[o - start : o - start + n]) for o, n in group]
                        yield pa.RecordBatch.from_pylist(found, kinds)
                at = end

    # The index is small whatever the archives hold, so its own size says nothing about the work.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    wanted = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(read, _RECORD)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read every record back and list what it holds.

    A revisit has no payload of its own; its size is that of the page it refers to.
    """
    folder = scratch_path(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(index, folder).select("page_id", F.octet_length("payload").alias("own_bytes"), "digest", "record_type", "refers_to")
    records = saved(records, "warc-records")
    referred = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("id"), F.col("digest").alias("same")).distinct()
    sizes = records.where("record_type = 'response'").join(referred, (F.col("page_id") == F.col("id")) & (F.col("digest") == F.col("same")))
    sizes = sizes.groupBy("digest").agg(F.max("own_bytes").alias("shared_bytes"))
    found = records.join(sizes, "digest", "left")
    size = F.coalesce("own_bytes", "shared_bytes").cast("long")
    return found.select("page_id", size.alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
