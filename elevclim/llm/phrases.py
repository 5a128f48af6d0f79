"""Find phrases: words that stand together more often than their parts would by chance.

Counts are kept as sorted streams. In prefix order a phrase directly follows its own first words, in
suffix order its last words, so that one pass over each stream tells every phrase the counts of both
parts at every cut. Streams are dealt to tasks by range: even a word that begins a third of all phrases
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.llm.words import WORD, byte_kinds, cut_words, text_blocks
from elevclim.plans.common import save_in_workspace
from elevclim.session import cut_lineage

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase goes if a longer one makes up this percentage of its occurrences.
LONGER_PERCENT = 50
TOP_PHRASES = 2000
NO_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

# Text that is counted at once in a task.
BLOCK_BYTES = 8 << 20

_KINDS = byte_kinds(WORD, gap=b" \t", piece=b".,;:!?\n\v\f\r")
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64()), ("followers", pa.string())])


def _with_followers(words: pa.Array, heads: int, longer: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Per head, the words that follow it, joined by spaces; a count above 1 stands after a tab."""
    followers = words.take(longer % len(words))
    counted = pc.binary_join_element_wise(followers, pa.array(counts).cast(pa.string()).cast(pa.binary()), b"\t")
    ends = np.searchsorted(longer // len(words), np.arange(heads + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, pc.if_else(counts > 1, counted, followers)), b" ")


def count_in_texts(texts: pa.Array, max_words: int) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
    """The phrases of one word, of two words and so on, each once and in order, with their counts.

    Those of ``max_words`` words are not listed. They are the followers of those one word shorter.
    """
    cut = cut_words(texts, _KINDS)
    coded = cut.words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    words = coded.dictionary.take(pa.array(order))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    word = place[coded.indices.to_numpy()]
    phrases, counts = words, np.bincount(word, minlength=len(words))
    starts, phrase = np.arange(len(word)), word
    for n in range(1, max_words):
        # A phrase grows by the word after it, if that lies in the same piece.
        fits = starts + n < len(word)
        starts, phrase = starts[fits], phrase[fits]
        fits = cut.pieces[starts] == cut.pieces[starts + n]
        starts, phrase = starts[fits], phrase[fits]
        longer = phrase * len(words) + word[starts + n]
        if n + 1 == max_words:
            yield phrases, counts, _with_followers(words, len(phrases), *np.unique(longer, return_counts=True))
        else:
            yield phrases, counts, pa.nulls(len(phrases), pa.binary())
            longer, phrase, counts = np.unique(longer, return_inverse=True, return_counts=True)
            phrases = pc.binary_join_element_wise(phrases.take(longer // len(words)), words.take(longer % len(words)), b" ")


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase`` (words joined by a space) and ``f``, its occurrences in all texts.

    Phrases below ``min_count`` are left out. The empty phrase of a language counts its words.

    Counts are added up per block of text before they are shuffled. The longest phrases travel with their
    first words, as most of them can be dropped unseen: they are no more frequent than these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, n_bytes=BLOCK_BYTES):
            for lang in block["lang"].unique():
                texts = block["text"].filter(pc.equal(block["lang"], lang))
                for n, (phrases, counts, followers) in enumerate(count_in_texts(texts, max_words)):
                    if not n:
                        columns = [pa.array([lang]), pa.array([""]), pa.array([counts.sum()]), pa.nulls(1, pa.string())]
                        yield pa.RecordBatch.from_arrays(columns, schema=_COUNTED)
                    columns = [pa.repeat(lang, len(counts)), phrases.cast(pa.string()), pa.array(counts), followers.cast(pa.string())]
                    found = pa.RecordBatch.from_arrays(columns, schema=_COUNTED)
                    for first in range(0, len(found), 100_000):
                        yield found.slice(first, 100_000)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    sent = texts.mapInArrow(run, "lang string, phrase string, f bigint, followers string").repartition("lang", "phrase")
    total = F.sum("f").over(Window.partitionBy("lang", "phrase"))
    frequent = sent.withColumn("total", total).where((F.col("total") >= min_count) | (F.col("phrase") == ""))
    # The phrase itself is the entry without a follower. Both steps keep the rows where the shuffle put them.
    entries = frequent.select(
        "lang", "phrase", "f", F.explode(F.expr("concat(array(''), coalesce(split(nullif(followers, ''), ' '), array()))")).alias("entry")
    )
    each = entries.select(
        "lang", "phrase", F.substring_index("entry", "\t", 1).alias("follower"),
        F.expr("if(entry = '', f, coalesce(cast(get(split(entry, '\t'), 1) as bigint), 1))").alias("f"),
    )
    counted = each.groupBy("lang", "phrase", "follower").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("phrase") == ""))
    return counted.select("lang", F.expr("if(follower = '', phrase, concat(phrase, ' ', follower))").alias("phrase"), "f")


def with_part_counts(phrases: DataFrame, order: str, name: str, max_words: int) -> DataFrame:
    """Add the array ``name``: the counts ``f`` of the first word of ``order``, of its first two words and so on.

    ``order`` holds a phrase's words, forwards or backwards. Every first part of a phrase must be among
    ``phrases`` too: it then stands before the phrase in sorted order, and the last one passed is its own.
    """
    stream = cut_lineage(phrases.repartitionByRange("lang", order).sortWithinPartitions("lang", order))
    sizes = range(1, max_words)
    # What each task's range begins with: one row of counts for each task.
    placed = stream.select("f", order, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    ends = placed.groupBy("part").agg(*[F.max_by("f", F.when(F.size(order) == n, F.col("at"))).alias(f"f{n}") for n in sizes])
    passed, before = [0] * len(sizes), {}
    for row in sorted(ends.collect()):
        before[row.part] = passed
        passed = [now if now is not None else earlier for now, earlier in zip(row[1:], passed)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = before.get(TaskContext.get().partitionId())
        for batch in batches:
            if not len(batch):
                continue
            f, size = batch["f"].to_numpy(), pc.list_value_length(batch[order]).to_numpy()
            counts = np.empty((len(f), len(sizes)), np.int64)
            for column, n in enumerate(sizes):
                latest = np.maximum.accumulate(np.where(size == n, np.arange(len(f)), -1))
                counts[:, column] = np.where(latest < 0, last[column], f[latest])
            last = counts[-1].tolist()
            parts = pa.ListArray.from_arrays(np.arange(len(f) + 1, dtype=np.int32) * len(sizes), counts.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], [*batch.schema.names, name])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in stream.schema)
    return stream.mapInArrow(run, f"{fields}, `{name}` array<bigint>")


def find_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    longer_percent: int = LONGER_PERCENT,
    top: int = TOP_PHRASES,
) -> DataFrame:
    """The best ``top`` phrases of 2 to ``max_words`` words of each language (null: ``und``).

    Cut in two, a phrase of count ``a`` whose parts occur ``l`` and ``r`` times scores a * a / (l * r) in
    millionths; its lowest-scoring cut counts, of equal ones the first. Phrases that mostly occur inside a
    longer one are dropped. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.

    Null and empty texts hold no words. Repeated rows count each. Phrases lie within the pieces between
    marks. An empty table gives no rows; other columns are ignored.
    """
    counts = save_in_workspace(count_phrases(docs, max_words, min_count), "phrase-counts")
    forwards = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    left = with_part_counts(forwards, "words", "left", max_words)
    both = with_part_counts(left.withColumn("backwards", F.reverse("words")), "backwards", "right", max_words)
    phrases = save_in_workspace(both.withColumn("size", F.size("words")).where("size > 1"), "phrases")

    # A longer phrase holds its first words and its last words; phrases within those are held by them in turn.
    held = [("slice(words, 1, size - 1)", "left"), ("slice(words, 2, size - 1)", "right")]
    within = phrases.where("size > 2").select(
        "lang",
        F.explode(F.array(*[F.expr(f"if(100 * f >= {longer_percent} * {part}[size - 2], {words}, null)") for words, part in held])).alias("words"),
    )
    free = phrases.join(within.where("words is not null").distinct(), ["lang", "words"], "left_anti")
    exact = "cast({} as decimal(15, 0))".format
    cuts = f"""transform(sequence(1, size - 1), k -> struct(
        ({exact('f')} * {exact('f')} * {SCORE_SCALE}) div ({exact('left[k - 1]')} * {exact('right[size - k - 1]')}) as score,
        k, left[k - 1] as l, right[size - k - 1] as r))"""
    scored = free.withColumn("cut", F.array_min(F.expr(cuts))).select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language of the documents table."""
    return find_phrases(spark.read.parquet(f"{root}/documents.parquet"))
