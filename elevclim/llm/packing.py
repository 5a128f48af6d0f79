"""Pack tokenized documents into training sequences with little padding.

Documents are dealt into random groups. Within a group, pieces of documents are placed first-fit
decreasing: each goes to the first sequence with enough room, found by a tournament tree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.llm.token_ids import VOCABULARY, worker_encoder
from elevclim.llm.words import text_blocks

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# Tokens of a group; its ids take 4 bytes each.
GROUP_TOKENS = 1 << 22

PIECE = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: the longest first, each into the first bin with enough room.

    A node of the tournament tree holds the largest room among the bins below it, so that the first
    fitting bin is found on one way down. Every length is at most ``capacity``.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_group(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Cut documents of ``counts`` tokens into pieces and place them.

    A document longer than a sequence fills whole ones; what is left of it is packed with the others.
    """
    pieces = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(capacity, counts[doc] - start)
    whole = length == capacity
    sequence, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    sequence[whole] = np.arange(whole.sum())
    bins, offset[~whole] = first_fit(length[~whole], capacity)
    sequence[~whole] = bins + whole.sum()
    return {"doc": doc, "start": start, "length": length, "sequence": sequence, "offset": offset}


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Tokenize all ``docs`` and place every token in one sequence of at most ``capacity`` tokens.

    ``vocabulary_file`` is a tokenizer file whose words are independent of each other; it is read on
    the driver. Each document ends with ``end_id``. Returns one row per piece: ``doc_id``, ``start``
    (tokens of the document before it), ``length``, ``ids`` (unsigned 32-bit little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Null and empty texts are a single ``end_id``. Repeated rows and rows without ``doc_id`` are packed
    like any other. An empty table gives no rows; other columns are ignored. Groups hold about
    ``group_tokens`` tokens and never more than one document beyond that.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        base = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal base
            counts = np.array([len(ids) for _, ids in held], np.int64)
            placed = pack_group(counts, capacity)
            doc, start, length = placed["doc"], placed["start"], placed["length"]
            ids = [held[d][1][a : a + n].tobytes() for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            columns = [
                pa.array([held[d][0] for d in doc.tolist()], pa.int64()),
                pa.array(start),
                pa.array(length),
                pa.array(ids, pa.binary()),
                pa.array(counts[doc]),
                pa.array(placed["sequence"] + base),
                pa.array(placed["offset"]),
            ]
            base += int(placed["sequence"].max()) + 1
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PIECE.split(", ")])

        for part in text_blocks(batches):
            ids, counts = encoder.encode(part["text"])
            ends = np.cumsum(counts)
            for doc_id, a, b in zip(part["doc_id"].to_pylist(), (ends - counts).tolist(), ends.tolist()):
                held.append((doc_id, np.append(ids[a:b], np.uint32(end_id)).astype("<u4")))
                tokens += b - a + 1
                if tokens >= group_tokens:
                    yield packed()
                    held, tokens = [], 0
        if held:
            yield packed()

    # Rows that repeat an id are dealt apart by the part of the input that they come from.
    return (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.spark_partition_id().alias("part"))
        .withColumn("turn", F.xxhash64("doc_id", "part"))
        .repartition("turn")
        .sortWithinPartitions("turn", "doc_id", "text")
        .select("doc_id", "text")
        .mapInArrow(run, PIECE)
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of the documents table lies, with a checksum of its ids.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, VOCABULARY))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
