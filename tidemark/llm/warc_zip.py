"""Web archives (WARC) packaged in ZIP files: writing, locating and range-reading records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch, with_small_side

DATA, INDEX = "archive/data.warc.gz", "indexes/data.idx"
#: An archive is closed beyond this size, and records are read in ranges of about this size.
ARCHIVE_BYTES, RANGE_BYTES = 1 << 30, 4 << 20
#: Ranges that one task reads, once there are enough for every core.
TASK_RANGES = 16
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A stored member of a ZIP file: where its bytes lie."""

    name: str
    start: int
    size: int


def stored_members(read_at: Callable[[int, int], bytes], size: int) -> list[Member]:
    """Locate the members of a ZIP file of ``size`` bytes from its directories alone.

    ``read_at(length, offset)`` reads bytes.  The central directory, or its
    ZIP64 form where a number doesn't fit, lists the members; a compressed
    one can't be read in ranges and raises ValueError, as does a file
    without a directory.
    """
    tail = read_at(min(size, 65_557), max(0, size - 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0 or len(tail) - end < 22:
        raise ValueError("not a ZIP file: it has no central directory")
    length, offset = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, offset = struct.unpack_from("<QQ", read_at(56, at), 40)
    directory, members, at = read_at(length, offset), [], 0
    while at < length:
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name, extra, comment = struct.unpack_from("<LLHHH", directory, at + 20)
        (header,) = struct.unpack_from("<L", directory, at + 42)
        title = directory[at + 46 : at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        fields, field_end = at + 46 + name, at + 46 + name + extra
        while fields + 4 <= field_end:
            kind, n = struct.unpack_from("<HH", directory, fields)
            if kind == 1:  # ZIP64: holds, in this order, the numbers that are all ones above
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, fields + 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            fields += 4 + n
        if method:
            raise ValueError(f"member {title} is compressed and can't be read in ranges")
        local_name, local_extra = struct.unpack("<HH", read_at(4, header + 26))
        members.append(Member(title, header + 30 + local_name + local_extra, full))
        at += 46 + name + extra + comment
    return members


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: int, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One WARC record, compressed by itself; a revisit of ``first`` leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first is not None
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:record:{key}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if revisit:
        head += [f"WARC-Profile: {_IDENTICAL}", f"WARC-Refers-To: <urn:record:{first}>"]
    block = http if revisit else http + payload
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(folder)
        fs.create_dir(root, recursive=True)
        records = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        record = next(records, None)
        while record is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with fs.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while record is not None and at < ARCHIVE_BYTES:
                        packed = _record(*record)
                        data.write(packed)
                        index.append(f"{at} {len(packed)}\n")
                        at += len(packed)
                        record = next(records, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.record_batch([[f"{folder}/{name}"]], ["path"])

    return run


def write_archives(records: DataFrame, scratch: Scratch, key: str = "page_id", url: str = "url", payload: str = "html", least: int = 0) -> DataFrame:
    """Write a WARC record per row into ZIP archives and return their paths (path).

    Of records with equal payloads of ``least`` bytes or more, the one with
    the smallest key is a response and the others are revisits of it.  A
    null payload is empty, a null url is left out.  Each task writes files
    of its own under new names; only the names that a finished task returned
    are kept, so a task that runs again leaves no record twice.
    """
    data = F.coalesce(F.col(payload).cast("string").cast("binary"), F.lit(b""))
    rows = records.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), data.alias("payload")).withColumn("sha", F.sha1("payload"))
    firsts = rows.where(F.octet_length("payload") >= least).groupBy("sha").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    told = with_small_side(rows, scratch.keep(firsts.select("sha", "first")), ["sha"], "left")
    told = told.select("key", "url", "payload", F.when(F.col("first") != F.col("key"), F.col("first")).alias("first"))
    return scratch.keep(told.mapInArrow(_write(f"{scratch.root}/archives"), "path string"))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the WARC members of archives into ranges of whole records, by their indexes."""
    for path in (p for batch in batches for p in batch.column(0).to_pylist()):
        fs, name = _file_system(path)
        with fs.open_input_file(name) as file:
            members = stored_members(file.read_at, file.size())
            indexes = {m.name.rsplit("/", 1)[-1].split(".")[0]: m for m in members if m.name.startswith("indexes/")}
            out = []
            for member in members:
                if not member.name.endswith((".warc", ".warc.gz")):
                    continue
                begin = end = 0
                if index := indexes.get(member.name.rsplit("/", 1)[-1].split(".")[0]):
                    for line in file.read_at(index.size, index.start).splitlines():
                        at, length = map(int, line.split())
                        end = at + length
                        if end - begin >= RANGE_BYTES:
                            out.append((member.start + begin, end - begin))
                            begin = end
                if begin < member.size:
                    out.append((member.start + begin, member.size - begin))
        yield pa.record_batch([pa.array([path] * len(out), pa.string()), pa.array([a for a, _ in out], pa.int64()), pa.array([n for _, n in out], pa.int64())], ["path", "start", "length"])


def _inflated(data: bytes) -> bytes:
    """The content of gzip members that follow each other, or the data as they are."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) + data


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each WARC record; names of headers in lower case."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4 : at]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "url", "payload_digest", "refers_to", "payload_bytes", "payload"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    for batch in batches:
        for path, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            fs, name = _file_system(path)
            with fs.open_input_file(name) as file:
                data = _inflated(file.read_at(length, start))
            rows = []
            for headers, block in parse_records(data):
                http, _, payload = block.partition(b"\r\n\r\n")
                sizes = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                revisit = headers["warc-type"] == "revisit"
                rows.append((
                    headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-target-uri"),
                    headers.get("warc-payload-digest", "").rpartition(":")[2], headers.get("warc-refers-to", "").strip("<>") or None,
                    int(sizes[1]) if revisit and sizes else len(payload), None if revisit else payload,
                ))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of ZIP-packaged web archives (path) without unpacking them.

    Returns record_id, record_type, url, payload_digest (base 32),
    refers_to, payload_bytes (of the full payload, also for revisits) and
    payload (null for revisits).  Each archive's directories and index give
    ranges of whole records, which are spread over all cores and read.
    """
    spark = archives.sparkSession
    ranges = Scratch(spark, "ranges").keep(archives.mapInArrow(_ranges, "path string, start long, length long"))
    n = ranges.count()
    tasks = max(1, min(n, spark.sparkContext.defaultParallelism), n // TASK_RANGES)
    return ranges.repartition(tasks).mapInArrow(
        _read, "record_id string, record_type string, url string, payload_digest string, refers_to string, payload_bytes long, payload binary"
    )
