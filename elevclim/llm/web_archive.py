"""Write web pages as WARC records in ZIP packages, and read records back by byte range.

A package holds a WARC file, whose records are compressed one by one, and an index of their places.
Both are stored as they are, so a reader finds a record from the package's directory and the index
without unpacking anything. Pages with equal content are archived once; later ones refer to it.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.plans.common import save_in_workspace
from elevclim.session import workspace

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"

# Equal payloads from this size on are archived once.
REVISIT_BYTES = 100
# Compressed bytes after which a package is closed, and bytes read at once.
PACKAGE_BYTES = 64 << 20
READ_BYTES = 8 << 20
# The capture time of pages is not known.
CAPTURED = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


class Member(NamedTuple):
    """A file of a ZIP package: compression method, sizes and the place of its local header."""

    method: int
    packed: int
    size: int
    header: int


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file in storage that all executors share."""
    return fs.FileSystem.from_uri(storage_address(path))


def storage_address(path: str) -> str:
    """A path as Spark writes it in the form that Arrow's file systems read: ``s3a`` is plain ``s3`` there."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """The central directory of a ZIP file, also of one in ZIP64 format."""
    size = file.size()
    tail_start = max(0, size - 65_557)
    tail = file.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    entries, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
        locator = file.read_at(20, tail_start + end - 20)
        if locator[:4] == b"PK\x06\x07":
            entries, length, start = struct.unpack("<QQQ", file.read_at(56, struct.unpack("<Q", locator[8:16])[0])[32:56])
    directory = file.read_at(length, start)
    members, at = {}, 0
    for _ in range(entries):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("broken central directory")
        method = struct.unpack("<H", directory[at + 10 : at + 12])[0]
        packed, whole, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        header = struct.unpack("<I", directory[at + 42 : at + 46])[0]
        text = directory[at + 46 : at + 46 + name].decode()
        more = directory[at + 46 + name : at + 46 + name + extra]
        while len(more) >= 4:
            kind, n = struct.unpack("<HH", more[:4])
            if kind == 1:
                # 64-bit values, only of the fields that are full, in this order.
                values = iter(struct.unpack(f"<{n // 8}Q", more[4 : 4 + n // 8 * 8]))
                whole, packed, header = (next(values) if v == 0xFFFFFFFF else v for v in (whole, packed, header))
            more = more[4 + n :]
        members[text] = Member(method, packed, whole, header)
        at += 46 + name + extra + comment
    return members


def stored_start(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("only stored members can be read by range")
    name, extra = struct.unpack("<HH", file.read_at(30, member.header)[26:30])
    return member.header + 30 + name + extra


def _one_word(url: str) -> str:
    """An address without white space or control characters, which would end a field."""
    return quote(url, safe="/:?#[]@!$&'()*+,;=%~")


def _url_key(url: str) -> str:
    """An address with its host from right to left, as archive indexes sort them."""
    host, slash, path = re.sub(r"^\w+://", "", url).partition("/")
    return f"{','.join(reversed(host.lower().split('.')))}){slash}{path}" if url else "-"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or without its payload a revisit record if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": _one_word(url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """The values of a record written by ``warc_record``, in the order of the columns read back."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        found = re.search(r"-?\d+", warc.get(name, ""))
        return int(found[0]) if found else None

    revisit = warc["warc-type"] == "revisit"
    size, digest = int(_fields(http)["content-length"]), warc["warc-payload-digest"].partition(":")[2]
    return page("warc-record-id"), warc["warc-type"], page("warc-refers-to"), size, digest, None if revisit else payload


class _Package:
    """One ZIP package while it is written."""

    def __init__(self, storage: fs.FileSystem, path: str) -> None:
        self.path, self.records, self._index = path, 0, []
        self._stream = storage.open_output_stream(path)
        self._zip = zipfile.ZipFile(self._stream, "w", zipfile.ZIP_STORED)
        self._member = self._zip.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)
        self.size = 0

    def add(self, url: str, record: bytes) -> None:
        packer = zlib.compressobj(wbits=31)
        packed = packer.compress(record) + packer.flush()
        self._member.write(packed)
        place = {"url": url, "filename": RECORDS, "offset": self.size, "length": len(packed)}
        self._index.append(f"{_url_key(_one_word(url))} {re.sub('[^0-9]', '', CAPTURED)} {json.dumps(place)}")
        self.size += len(packed)
        self.records += 1

    def close(self) -> None:
        self._member.close()
        self._zip.writestr(zipfile.ZipInfo(INDEX), "\n".join(sorted(self._index)))
        self._zip.close()
        self._stream.close()


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``folder``, which all executors must share.

    Returns ``path`` and ``records`` of each package. Of pages with equal content of at least
    ``REVISIT_BYTES`` bytes, that with the smallest id is archived and the others refer to it. Null
    content counts as empty. Pages without id refer to others but are never referred to; rows that
    repeat an id are archived each. A task that is run again writes packages of new names, and only
    those of the successful run are listed. An empty table gives no packages.
    """
    content = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    first = (
        content.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1 and first is not null")
        .select("digest", "first")
    )
    # Stored, so that the join knows its size and moves pages only where there are very many copies.
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    records = content.join(save_in_workspace(first, "repeated-pages"), "digest", "left").select(
        "page_id", "url", "html", "digest", refers_to.alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        package = None

        def finished(package: _Package) -> pa.RecordBatch:
            package.close()
            path = f"{folder.rstrip('/')}/{package.path.rpartition('/')[2]}"
            return pa.RecordBatch.from_pydict({"path": [path], "records": [package.records]})

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch[c] for c in batch.schema.names)):
                if package is None:
                    name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.wacz"
                    package = _Package(storage, f"{root}/{name}")
                url = url.as_py()
                package.add(url, warc_record(page_id.as_py(), url, html.as_py().encode(), digest.as_py(), refers_to.as_py()))
                if package.size >= package_bytes:
                    yield finished(package)
                    package = None
        if package is not None:
            yield finished(package)

    return save_in_workspace(records.mapInArrow(run, "path string, records bigint"), "packages")


def read_records(path: str) -> Iterator[tuple]:
    """The records of one package, in their order in the archive, read in ranges of some megabytes."""
    storage, name = open_storage(path)
    with storage.open_input_file(name) as file:
        members = zip_members(file)
        index = file.read_at(members[INDEX].size, stored_start(file, members[INDEX])).decode()
        places = [json.loads(line.split(" ", 2)[2]) for line in index.split("\n") if line]
        starts = {archive: stored_start(file, members[archive]) for archive in {place["filename"] for place in places}}
        ranges = sorted((starts[place["filename"]] + place["offset"], place["length"]) for place in places)
        begin, held = 0, b""
        for start, length in ranges:
            if start < begin or start + length > begin + len(held):
                begin, held = start, file.read_at(max(length, READ_BYTES), start)
            yield parse_record(zlib.decompress(memoryview(held)[start - begin : start - begin + length], wbits=31))


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages listed by ``path``, one package to a task.

    Returns ``page_id``, ``record_type`` (response or revisit), ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` as the record states them, and ``payload`` (null in a revisit record).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def columns(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                for row in read_records(path.as_py()):
                    rows.append(row)
                    size += row[3]
                    if size >= READ_BYTES or len(rows) >= 10_000:
                        yield columns(rows)
                        rows, size = [], 0
                if rows:
                    yield columns(rows)

    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(run, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table and read it back: size, digest and kind of every page's record."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    records = read_archives(write_archives(pages, workspace(spark, "web-archive")))
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
