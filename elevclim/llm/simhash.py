"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks.

A fingerprint is the bitwise majority of the hashes of a text's word shingles. Two texts link when
their fingerprints differ in few bits. Candidates share two of ``radius + 2`` bit fields, which every
pair within the radius must; they are compared 64 at a time, one machine word per bit plane.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.llm.components import connected_components
from elevclim.plans.common import save_in_workspace

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3

# A group of candidates with more members is compared in parts of about this size.
PART_SIZE = 8192
# Tasks that share the rows of a fingerprint with more copies than that.
COPY_PARTS = 256

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a whole text; 0 for a text without words.

    A-Z count as a-z. A bit is set if it is set in more than half of the shingles' hashes. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[start : start + _HASHES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint with the same 64 bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def _field_keys(mark: str, radius: int) -> F.Column:
    """One key for each two of ``radius + 2`` bit fields: fingerprints within the radius share a key."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    fields = [
        F.shiftrightunsigned(mark, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])
    ]
    return F.array(*(F.xxhash64(F.lit(i), *pair) for i, pair in enumerate(combinations(fields, 2))))


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of fingerprints in rows of 64: word ``[b, r]`` holds bit ``b`` of row ``r``'s members."""
    flat = values.reshape(-1)
    return np.stack(
        [np.packbits((flat >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").view(np.uint64) for b in range(64)]
    )


def _near_lanes(
    queries: np.ndarray, planes: np.ndarray, lanes: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprint ``q`` with the 64 members of block ``b`` for each pair ``(q, b)``.

    Every lane has a bit-sliced counter of differing bits that overflows beyond the radius. Pairs of
    which all lanes have overflowed are abandoned. Returns the hits as (query, slot).
    """
    query, block = pairs
    width = max(1, radius.bit_length())
    start = (1 << width) - radius - 1
    counter = [np.full(len(query), _ALL if start >> i & 1 else np.uint64(0)) for i in range(width)]
    over = ~lanes[block]
    for bit in range(64):
        carry = planes[bit][block] ^ (np.uint64(0) - ((queries[query] >> np.uint64(bit)) & np.uint64(1)))
        for i in range(width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        over |= carry
        if bit % 8 == 7:
            alive = over != _ALL
            if not alive.all():
                query, block, over = query[alive], block[alive], over[alive]
                counter = [c[alive] for c in counter]
    hit, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return query[hit], block[hit] * 64 + lane


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the members that pairs ``(a, b)`` connect their smallest position as label."""
    while (differ := label[a] != label[b]).any():
        one, two = label[a[differ]], label[b[differ]]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (further := label[label]).tolist() != label.tolist():
            label = further
    return label


def _compare_groups(group: np.ndarray, side: np.ndarray, marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the members of each group (rows sorted by group) with as few pairs as connect them.

    ``side``: 0 asks, 1 is asked, 2 does both.
    """
    asked = np.flatnonzero(side != 0)
    _, first, sizes = np.unique(group[asked], return_index=True, return_counts=True)
    blocks = -(-sizes // 64)
    block_start = np.cumsum(blocks) - blocks
    of = np.repeat(np.arange(len(sizes)), sizes)
    slot = block_start[of] * 64 + np.arange(len(asked)) - first[of]
    values = np.zeros(blocks.sum() * 64, np.uint64)
    members = np.zeros(len(values), np.int64)
    filled = np.zeros(len(values), np.uint8)
    values[slot], members[slot], filled[slot] = marks[asked], asked, 1
    planes, lanes = _planes(values), np.packbits(filled, bitorder="little").view(np.uint64)

    asking = np.flatnonzero(side != 1)
    names = group[asked][first]
    at = np.minimum(np.searchsorted(names, group[asking]), len(names) - 1)
    known = names[at] == group[asking]
    asking, at = asking[known], at[known]
    label = np.arange(len(marks))
    ends = np.cumsum(blocks[at])
    step, done = 1 << 15, 0
    while done < len(asking):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + step, "right")))
        n = blocks[at[done:upto]]
        query = np.repeat(asking[done:upto], n)
        block = np.repeat(block_start[at[done:upto]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit, where = _near_lanes(marks, planes, lanes, (query, block), radius)
        label = _unite(label, hit, members[where])
        done = upto
    linked = np.flatnonzero(label != np.arange(len(marks)))
    return linked, label[linked]


def _links(candidates: DataFrame, radius: int) -> DataFrame:
    """``candidates``: ``key``, ``low``, ``high``, ``side``, ``fingerprint``, ``node``, dealt and sorted by group."""

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        key, low, high, side, mark, node = (table[c].to_numpy() for c in table.column_names)
        starts = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        group = np.concatenate([[0], np.cumsum(starts)])
        size = np.bincount(group)
        several = size[group] > 1
        group, side, mark, node = group[several], side[several], mark[several], node[several]
        if len(group):
            a, b = _compare_groups(group, side, mark.view(np.uint64), radius)
        else:
            a = b = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["node", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            # The last group of a batch can go on in the next one.
            last = np.ones(len(batch), bool)
            for name in ("key", "low", "high"):
                values = batch[name].to_numpy()
                last &= values == values[-1]
            cut = int(np.argmax(last))
            if cut or (held and any(held[-1][c][-1] != batch[c][0] for c in ("key", "low", "high"))):
                yield compare([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(held)

    return candidates.mapInArrow(run, "node bigint, other bigint")


def _label_rows(marks: DataFrame, classes: DataFrame, part_size: int) -> DataFrame:
    """``marks`` with the ``component_id`` that ``classes`` holds for each ``fingerprint``.

    Rows of fingerprints with more than ``part_size`` ``copies`` are dealt to many tasks: they meet their few
    labels first, by fingerprint and part, and then go on under keys of their own.
    """
    crowded = classes.where(F.col("copies") > part_size).select(
        "fingerprint",
        F.struct("component_id").alias("early"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(COPY_PARTS - 1).cast("bigint"))).alias("part"),
    )
    own = F.xxhash64("doc_id")
    early = marks.withColumn("part", F.pmod(own, F.lit(COPY_PARTS))).join(crowded, ["fingerprint", "part"], "left")
    labels = classes.select(F.col("fingerprint").alias("key"), "component_id")
    return (
        early.withColumn("key", F.when(F.col("early").isNull(), F.col("fingerprint")).otherwise(own))
        .join(labels, "key", "left")
        .withColumn("component_id", F.when(F.col("early").isNull(), F.col("component_id")).otherwise(F.col("early.component_id")))
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DIFFERING_BITS,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Fingerprint every document and label it with its group of near copies.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    reachable over links of at most ``radius`` differing bits, itself included; one row per input row.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows are copies of
    each other. A row without ``doc_id`` takes the label of equal fingerprints that have one, else
    null. An empty table gives no rows; other columns are ignored. Equal fingerprints are one
    candidate, and large candidate groups are split into parts that are compared pairwise, so that
    copies never meet in one task and no link is lost.
    """
    marks = save_in_workspace(fingerprints(docs, shingle_words), "fingerprints")
    classes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    keyed = classes.where("node is not null").select(
        F.explode(_field_keys("fingerprint", radius)).alias("key"), "fingerprint", "node"
    )
    crowded = (
        keyed.groupBy("key")
        .count()
        .where(F.col("count") > part_size)
        .select("key", F.ceil(F.col("count") / part_size).cast("int").alias("parts"))
    )
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    candidates = (
        keyed.join(crowded, "key", "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)))
        .select(
            "key",
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            F.expr("CASE WHEN part = other THEN 2 WHEN part < other THEN 0 ELSE 1 END").alias("side"),
            "fingerprint",
            "node",
        )
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "node")
    )
    labels = connected_components(_links(candidates, radius))
    labelled = classes.join(labels, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    return _label_rows(marks, labelled, part_size).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest ``doc_id`` stays.

    Rows without ``doc_id`` stay; of rows equal in id and text, one stays. An id names a document: rows that
    share it but differ in text stay or go together. Columns are those of ``docs``.
    """
    copies = near_duplicates(docs, **options).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
