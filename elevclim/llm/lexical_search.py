"""Rank documents for many queries by the words they share.

Documents are searched in blocks. Each query term has a posting list of the documents that hold it, with
their impacts (what the term adds to a score), and a sparse table that answers which document of any range
has the largest impact. The sum of these maxima bounds every score in an interval of documents. A search
takes the intervals with the highest bounds, scores the document of largest impact in each and splits the
interval there, until no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.llm.words import WORD, byte_kinds, cut_words, text_blocks
from elevclim.plans.common import save_in_workspace

TOP_DOCUMENTS = 10
# Queries that are answered in one pass over the texts; their terms are sent to every task.
QUERIES_AT_ONCE = 10_000
# Documents and postings of a block; its tables take about 100 bytes for each posting.
BLOCK_DOCUMENTS = 1 << 14
BLOCK_POSTINGS = 1 << 20
# Intervals that are split at once.
SPLITS = 256

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_KINDS = byte_kinds(WORD, gap=bytes(i for i in range(128) if not chr(i).isalnum()))


def query_terms(texts: list[str | None]) -> list[dict[str, int]]:
    """Each text's terms and how often they occur."""
    cut = cut_words(pa.array(texts, pa.string()), _KINDS)
    words = cut.words.cast(pa.string()).to_pylist()
    return [Counter(words[a:b]) for a, b in zip([0, *cut.text_ends], cut.text_ends)]


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document with any term: ``doc_id``, ``n`` (all its terms) and, for those of ``terms``, their
    places in the list and their occurrences as ``held`` and ``tf``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array([term.encode() for term in terms], pa.binary())
        for block in text_blocks(batches):
            cut = cut_words(block["text"], _KINDS)
            coded = cut.words.dictionary_encode()
            place = pc.index_in(coded.dictionary, wanted).fill_null(-1).to_numpy()
            term = place[coded.indices.to_numpy()].astype(np.int64)
            n = np.diff(cut.text_ends, prepend=0)
            doc = np.repeat(np.arange(len(n)), n)
            pairs, tf = np.unique((doc * max(1, len(terms)) + term)[term >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(n) + 1) * max(1, len(terms))).astype(np.int32)
            held = pa.ListArray.from_arrays(ends, (pairs % max(1, len(terms))).astype(np.int32))
            times = pa.ListArray.from_arrays(ends, tf)
            rows = pa.RecordBatch.from_arrays([block["doc_id"], pa.array(n), held, times], ["doc_id", "n", "held", "tf"])
            yield rows.filter(pa.array(n > 0))

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, n bigint, held array<int>, tf array<bigint>")


class BlockIndex:
    """Posting lists of a block of documents, one after the other, with a sparse table of range maxima."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int) -> None:
        self._documents = documents
        key = term.astype(np.int64) * documents + doc
        order = np.argsort(key)
        self._key, self._impact = key[order], impact[order]
        lists = np.unique(self._key // documents, return_counts=True)[1]
        levels = int(lists.max(initial=1)).bit_length()
        # Row i: the posting of largest impact among the 2 ** i from each posting on.
        self._largest = np.zeros((levels, len(key)), np.int32)
        self._largest[0] = np.arange(len(key))
        for i in range(1, levels):
            half = 1 << (i - 1)
            one, other = self._largest[i - 1, :-half], self._largest[i - 1, half:]
            self._largest[i, :-half] = np.where(self._impact[one] >= self._impact[other], one, other)
        self._level = np.frexp(np.arange(int(lists.max(initial=0)) + 1))[1] - 1

    def _bounds(self, first: np.ndarray, last: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval, given the range of each term's postings: the sum of their largest impacts, and the
        document of the largest one."""
        some = last > first
        level = np.where(some, self._level[last - first], 0)
        at = np.minimum(first, len(self._key) - 1)
        one, other = self._largest[level, at], self._largest[level, np.where(some, last - (1 << level), at)]
        largest = np.where(self._impact[one] >= self._impact[other], one, other)
        impacts = np.where(some, self._impact[largest] * times, 0)
        best = impacts.argmax(axis=1)
        return impacts.sum(axis=1), self._key[largest[np.arange(len(best)), best]] % self._documents

    def search(self, terms: np.ndarray, times: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents of highest score above 0, equal scores in order of the documents."""
        start = terms.astype(np.int64) * self._documents
        first, last = np.searchsorted(self._key, start)[None], np.searchsorted(self._key, start + self._documents)[None]
        held = (last > first)[0]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not held.any():
            return found, scores
        start, times, first, last = start[held], times[held], first[:, held], last[:, held]
        bound, split = self._bounds(first, last, times)
        least = 1
        while len(bound):
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(-bound, SPLITS)[:SPLITS] if len(bound) > SPLITS else slice(None)] = True
            doc, low, high = split[chosen], first[chosen], last[chosen]
            at = np.searchsorted(self._key, start + doc[:, None])
            here = np.minimum(at, len(self._key) - 1)
            hit = self._key[here] == start + doc[:, None]
            found = np.concatenate([found, doc])
            scores = np.concatenate([scores, np.where(hit, self._impact[here] * times, 0).sum(axis=1)])
            best = np.lexsort((found, -scores))[:top]
            found, scores = found[best], scores[best]
            if len(scores) == top:
                least = max(1, scores[-1])
            # What is left of the chosen intervals on both sides of the documents just scored.
            sides = np.concatenate([low, at + hit]), np.concatenate([at, high])
            bounds, splits = self._bounds(*sides, times)
            keep, new = ~chosen & (bound >= least), bounds >= least
            first, last = np.concatenate([first[keep], sides[0][new]]), np.concatenate([last[keep], sides[1][new]])
            bound, split = np.concatenate([bound[keep], bounds[new]]), np.concatenate([split[keep], splits[new]])
        return found[scores > 0], scores[scores > 0]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The weight of terms that ``holding`` of all ``documents`` hold: the rarer, the higher."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


def impacts(weight: np.ndarray, tf: np.ndarray, n: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term adds to a document's score: more the more often it occurs, less in long documents."""
    length = 100 - 75 + 75 * n * documents // max(1, all_terms)
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * length))


def _search_once(docs: DataFrame, queries: list, top: int) -> DataFrame:
    """Results of ``queries`` (item id and text), one pass over the texts for all of them."""
    asked = query_terms([text for _, text in queries])
    terms = sorted(set().union(*asked))
    place = {term: i for i, term in enumerate(terms)}
    counted = save_in_workspace(count_terms(docs, terms), "term-counts")
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("held").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = term_weights(documents, holding)

    def search_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks()
        held, tf = block["held"].combine_chunks(), block["tf"].combine_chunks()
        doc = np.repeat(np.arange(len(block)), pc.list_value_length(held).to_numpy())
        term = held.flatten().to_numpy()
        impact = impacts(weights[term], tf.flatten().to_numpy(), block["n"].to_numpy()[doc], documents, all_terms)
        index = BlockIndex(term, doc, impact, len(block))
        results = []
        for number, counts in enumerate(asked):
            at = np.fromiter(map(place.__getitem__, counts), np.int64, len(counts))
            found, scores = index.search(at, np.fromiter(counts.values(), np.int64, len(counts)), top)
            results.append((np.full(len(found), number), found, scores))
        number, found, scores = map(np.concatenate, zip(*results))
        items = pa.array([item for item, _ in queries], pa.int64())
        columns = [pa.array(number), items.take(pa.array(number)), block["doc_id"].combine_chunks().take(pa.array(found)), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, postings = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            postings += len(batch["held"].flatten())
            if size >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                yield search_block(held)
                held, size, postings = [], 0, 0
        if postings:
            yield search_block(held)

    found = counted.mapInArrow(run, "query bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP_DOCUMENTS) -> DataFrame:
    """The ``top`` documents with a score above 0 for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go by ``doc_id``, those
    without one last. Null and empty texts hold no terms: such queries find nothing, and such documents
    don't count in the statistics. Repeated documents are found each, and repeated queries are answered
    each. Empty tables give no rows; other columns are ignored.

    ``QUERIES_AT_ONCE`` queries are answered in one pass over the texts; more take further passes.
    """
    rows = queries.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).toLocalIterator()
    results = _search_once(docs, list(map(tuple, islice(rows, QUERIES_AT_ONCE))), top)
    while batch := list(map(tuple, islice(rows, QUERIES_AT_ONCE))):
        results = results.unionAll(_search_once(docs, batch, top))
    return results


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item, to find test questions in training texts."""
    documents, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(documents, items)
