"""Web archives packaged in ZIP files, written and read in place.

A package holds one stored member of gzipped WARC records and one of index
lines, each naming a record's place.  Readers fetch the ZIP directory at the
end of a package, then the index, and then only ranges of records, so one
package is read by many tasks and nothing is unpacked.
"""

from __future__ import annotations

import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.jsonl"
# A package is closed once it holds so many bytes of records.
PACKAGE_BYTES = 1 << 30
# Records are read in ranges of about this size.
RANGE_BYTES = 8 << 20
# Ranges that one task reads.
TASK_RANGES = 4
# Payloads of fewer bytes are never replaced by a reference.
LEAST_SHARED_BYTES = 100
# What a revisit record means, as the WARC standard names it.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class Member(NamedTuple):
    """A stored file inside a ZIP package: where its bytes start, and how many there are."""

    name: str
    start: int
    size: int


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as Spark names it; every executor must reach it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def with_references(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``pages`` with ``_digest``, ``_bytes`` and, for a repeated payload, the id of its first page in ``_first``."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.withColumn("_digest", F.sha2(payload, 256)).withColumn("_bytes", F.octet_length(payload))
    shared = (
        rows.where(F.col("_bytes") >= LEAST_SHARED_BYTES)
        .groupBy("_digest")
        .agg(F.min(id_col).alias("_first"), F.count("*").alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    return rows.join(shared, "_digest", "left")


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per page into packages under ``folder``; returns the ``package`` paths.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id becomes a response and the others revisits that refer to it.
    A null payload is empty, and a null address is left out.  All records bear the
    time of this call.  A task that is
    run again writes new files, and only the files of tasks that succeeded are
    returned: save the result before reading it more than once.
    """
    rows = with_references(pages.select(id_col, url_col, payload_col), id_col, payload_col).select(
        F.col(id_col).cast("string").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.when(F.col("_first").isNull() | (F.col("_first") == F.col(id_col)), F.coalesce(F.col(payload_col), F.lit(""))).alias("payload"),
        F.when(F.col("_first") != F.col(id_col), F.col("_first")).cast("string").alias("first"),
        F.col("_digest").alias("digest"),
        F.col("_bytes").cast("long").alias("bytes"),
    )

    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(**row, date=now) for batch in batches for part in _small(batch) for row in part.to_pylist())
        task = TaskContext.get()
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        for number in range(1 << 30):
            first = next(records, None)
            if first is None:
                return
            name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{number}.wacz"
            with store.open_output_stream(f"{path}/{name}") as out:
                write_package(out, first, records)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{name}"])], names=["package"])

    return rows.mapInArrow(run, "package string")


def _small(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def record(id: str | None, url: str | None, payload: str | None, first: str | None, digest: str, bytes: int, date: str) -> bytes:
    """One gzipped WARC record; without a payload it is a revisit of page ``first``."""
    block = b"" if payload is None else _HTTP + payload.encode("utf-8")
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:page:{'' if id is None else id}>",
        "WARC-Date": date,
        "WARC-Profile": REVISIT_PROFILE if payload is None else None,
        "WARC-Target-URI": url and "".join(url.split()),
        "WARC-Refers-To": first and f"<urn:page:{first}>",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": bytes,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_package(out, first: bytes, more: Iterator[bytes], most: int = PACKAGE_BYTES) -> None:
    """A package of ``first`` and of ``more`` records until it is full."""
    places, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            data: bytes | None = first
            while data is not None:
                member.write(data)
                places.append({"offset": at, "length": len(data)})
                at += len(data)
                data = next(more, None) if at < most else None
        package.writestr(INDEX, "".join(json.dumps(p) + "\n" for p in places))


def package_members(file: pa.NativeFile) -> dict[str, Member]:
    """Stored members of a ZIP file, found from the directory at its end, which may be a ZIP64 one."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        far = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", far, 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, packed, header = _wide(extra, full, packed, header)
        if method == zipfile.ZIP_STORED:
            local = file.read_at(30, header)
            members[name] = Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_size + extra_size + note_size
    return members


def _wide(extra: bytes, *values: int) -> list[int]:
    """Sizes and offset of a directory entry, with those that do not fit 32 bits taken from its ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            numbers = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(numbers) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return list(values)


def record_ranges(file: pa.NativeFile, most: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """``(offset, size)`` of runs of whole records in a package, by its index."""
    members = package_members(file)
    base, index = members[RECORDS].start, members[INDEX]
    begin = end = 0
    for line in file.read_at(index.size, index.start).splitlines():
        place = json.loads(line)
        end = place["offset"] + place["length"]
        if end - begin >= most:
            yield base + begin, end - begin
            begin = end
    if end > begin:
        yield base + begin, end - begin


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and payload of each gzipped record in ``data``."""
    while data:
        unpack = zlib.decompressobj(wbits=31)
        text = unpack.decompress(data) + unpack.flush()
        data = unpack.unused_data
        head, _, rest = text.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages listed in column ``package``.

    Returns ``id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload``.  Digest and size are those of the full payload; a revisit has
    them from its fields and a null payload.  A response whose payload does not
    match its digest fails the job.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column(0).to_pylist():
                store, path = file_system(package)
                with store.open_input_file(path) as file:
                    offsets, sizes = zip(*record_ranges(file))
                yield pa.RecordBatch.from_arrays([pa.array([package] * len(sizes)), pa.array(offsets), pa.array(sizes)], names=["package", "at", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = file_system(row["package"])
                with store.open_input_file(path) as file:
                    data = file.read_at(row["size"], row["at"])
                yield pa.RecordBatch.from_pylist([_row(*r) for r in parse_records(data)], schema=kind)

    kind = pa.schema([(n, pa.string()) for n in ("id", "url", "record_type", "refers_to", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
    ranges = saved(packages.select("package").mapInArrow(find, "package string, at long, size long"), "record_ranges")
    columns = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    # The table of ranges is tiny, so the number of tasks comes from what they read.
    return ranges.repartition(max(1, -(-ranges.count() // TASK_RANGES))).mapInArrow(read, columns)


def _row(fields: dict[str, str], payload: bytes) -> dict:
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "id": _page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To", "")),
        "payload_digest": digest,
        "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _page(urn: str) -> str | None:
    return urn.removeprefix("<urn:page:").removesuffix(">") or None
