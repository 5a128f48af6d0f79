"""Write token ids as framed binary records with an offset index, and read them in order or shuffled.

A file is a row of records. Each record is framed as in TFRecord files: the length of its content
(8 bytes), a masked checksum of the length (4), the content, and a masked checksum of the content (4).
The checksums are CRC-32. The content is the document's id and its token ids; the layout is that of
``_CONTENT`` below. All numbers are little-endian. Beside each file lies an index: the byte offset of
every record and the end of the file, 8 bytes each. A reader can so fetch records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.llm.token_ids import VOCABULARY, worker_encoder
from elevclim.llm.web_archive import open_storage
from elevclim.llm.words import text_blocks
from elevclim.plans.common import save_in_workspace
from elevclim.session import workspace

END_OF_DOCUMENT = 1
INDEX_SUFFIX = ".index"

# Bytes after which a file is closed, and bytes read at once.
FILE_BYTES = 256 << 20
READ_BYTES = 8 << 20

_LENGTH, _CHECK = struct.Struct("<Q"), struct.Struct("<I")
# Whether the document has an id, bytes of a token id, the document's id, and the number of token ids before it
# in the file; its token ids follow.
_CONTENT = struct.Struct("<BB6xqQ")

RECORD = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def masked_checksum(data: bytes) -> bytes:
    """A CRC-32, turned by 15 bits and shifted, so that checksums of data that hold checksums stay useful."""
    crc = zlib.crc32(data)
    return _CHECK.pack((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def framed(content: bytes) -> bytes:
    length = _LENGTH.pack(len(content))
    return b"".join((length, masked_checksum(length), content, masked_checksum(content)))


def read_frame(stream: pa.NativeFile) -> bytes | None:
    """The content of the next record, None at the end. ValueError if the file is broken."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != head[8:]:
        raise ValueError("broken record length")
    size = _LENGTH.unpack(head[:8])[0]
    content, check = stream.read(size), stream.read(4)
    if masked_checksum(content) != check:
        raise ValueError("broken record")
    return content


class _TokenFile:
    """One file and its index while they are written."""

    def __init__(self, storage: fs.FileSystem, path: str, id_type: str) -> None:
        self._storage, self.path, self.offsets, self.tokens, self._id_type = storage, path, [0], 0, np.dtype(id_type)
        self._stream = storage.open_output_stream(path)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        head = _CONTENT.pack(doc_id is not None, self._id_type.itemsize, doc_id or 0, self.tokens)
        content = head + ids.astype(self._id_type).tobytes()
        self._stream.write(framed(content))
        self.offsets.append(self.offsets[-1] + len(content) + 16)
        self.tokens += len(ids)

    def close(self) -> None:
        self._stream.close()
        with self._storage.open_output_stream(self.path + INDEX_SUFFIX) as index:
            index.write(np.array(self.offsets, "<u8").tobytes())


def write_token_files(
    docs: DataFrame, vocabulary_file: str, folder: str, end_id: int = END_OF_DOCUMENT, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Encode all ``docs`` and write their ids below ``folder``, which all executors must share.

    ``vocabulary_file`` is read on the driver. Each document ends with ``end_id``. Documents are written
    in ascending order of ``doc_id``, those without one first. Returns the files in that order: ``path``,
    ``records``, ``tokens`` and ``start``, the number of ids in the files before. Ids take 2 bytes in the
    files if the vocabulary has no more than 65,536, else 4.

    A null or empty text is a single ``end_id``. Rows that repeat an id are written each, in the order of
    their texts' hashes. An empty table gives no files; other columns are ignored. A task that is run
    again writes files of new names, and only those of the successful run are listed.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        id_type = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        part, number, file = TaskContext.get().partitionId(), 0, None

        def finished(file: _TokenFile) -> pa.RecordBatch:
            file.close()
            path = f"{folder.rstrip('/')}/{file.path.rpartition('/')[2]}"
            names = ["part", "number", "path", "records", "tokens"]
            return pa.RecordBatch.from_pydict(dict(zip(names, ([part], [number], [path], [len(file.offsets) - 1], [file.tokens]))))

        for block in text_blocks(batches):
            ids, counts = encoder.encode(block["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            ends = np.cumsum(counts + 1)
            for doc_id, first, last in zip(block["doc_id"].to_pylist(), (ends - counts - 1).tolist(), ends.tolist()):
                if file is None:
                    file = _TokenFile(storage, f"{root}/tokens-{part:05d}-{number:05d}-{uuid.uuid4().hex}.records", id_type)
                file.add(doc_id, ids[first:last])
                if file.offsets[-1] >= file_bytes:
                    yield finished(file)
                    file, number = None, number + 1
        if file is not None:
            yield finished(file)

    order = ["doc_id", "tie"]
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    files = save_in_workspace(
        ordered.mapInArrow(run, "part bigint, number bigint, path string, records bigint, tokens bigint"), "token-files"
    )
    # One row for each file.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "records", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _record(content: bytes, file_start: int) -> tuple:
    known, width, doc_id, before = _CONTENT.unpack_from(content)
    ids = np.frombuffer(content, f"<u{width}", offset=_CONTENT.size).astype("<u4")
    return doc_id if known else None, file_start + before, len(ids), ids.tobytes()


def _in_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in RECORD.split(", ")])

    rows, size = [], 0
    for row in records:
        rows.append(row)
        size += len(row[3])
        if size >= READ_BYTES or len(rows) >= 10_000:
            yield batch(rows)
            rows, size = [], 0
    if rows:
        yield batch(rows)


def read_token_files(files: DataFrame) -> DataFrame:
    """All records of ``files``, as ``write_token_files`` returns them, each file read once from end to end.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned
    32-bit little-endian). A record that fails its checksums fails the job.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                storage, name = open_storage(path)
                with storage.open_input_stream(name, buffer_size=READ_BYTES) as stream:
                    while (content := read_frame(stream)) is not None:
                        yield _record(content, start)

    one_each = files.select("path", "start").repartition(max(1, files.count()))
    return one_each.mapInArrow(lambda batches: _in_batches(records(batches)), RECORD)


def read_shuffled(files: DataFrame, seed: int) -> DataFrame:
    """The records of ``files`` in a random order that ``seed`` fixes, with the columns of ``read_token_files``.

    Only the indexes are shuffled; each record is then fetched from its place.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                storage, name = open_storage(path + INDEX_SUFFIX)
                with storage.open_input_stream(name) as stream:
                    offsets = np.frombuffer(stream.read(), "<u8").astype(np.int64)
                for first in range(0, len(offsets) - 1, 10_000):
                    part = offsets[first : first + 10_000]
                    part = part[part < offsets[-1]]
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(part), "start": [start] * len(part), "offset": part})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        opened: dict[str, pa.NativeFile] = {}
        for batch in batches:
            for path, start, offset in zip(*(batch[name].to_pylist() for name in ("path", "start", "offset"))):
                if path not in opened:
                    storage, name = open_storage(path)
                    opened[path] = storage.open_input_file(name)
                opened[path].seek(offset)
                yield _record(read_frame(opened[path]), start)

    listed = files.select("path", "start").repartition(max(1, files.count()))
    index = listed.mapInArrow(places, "path string, start bigint, offset bigint")
    shuffled = index.orderBy(F.xxhash64("start", "offset", F.lit(seed)), "start", "offset")
    return shuffled.mapInArrow(lambda batches: _in_batches(records(batches)), RECORD)


def token_file_contents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files and read them back: place, size and checksum of each document.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), vocabulary, workspace(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
