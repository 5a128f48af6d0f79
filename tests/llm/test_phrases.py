"""Phrases against a brute-force count."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from elevclim.llm import phrases

SCHEMA = "text string, lang string, phrase string, f string"


def brute_force(rows, max_words, min_count, percent, top):
    f, n = {}, Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                f.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {
            longer[i : i + size]
            for longer, a in candidates.items()
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * a >= percent * counts[longer[i : i + size]]
        }
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [
            (lang, rank, text.decode(), -a, l, r, n[lang], -score)
            for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:top], 1)
        ]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["The", "the", "of", "été", "\x01", "New", "York", "City", "ﬀ", "𝔘", "b-c", "zz"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "  ", "\t", " ", ", ", "\n"]) for _ in range(draw.randint(0, 90))) for _ in range(150)]
    made = [(text, draw.choice(["en", "en", "en", "fr", None, "und"]), "x", "y") for text in texts]
    return [*made, *made[:3], (None, "en", None, None), ("", None, None, None), ("new york city " * 5000, "de", None, None)]


@pytest.mark.parametrize("max_words, min_count, percent, top", [(3, 10, 50, 2000), (4, 3, 60, 25), (2, 1, 50, 40)])
def test_phrases_equal_brute_force(spark, monkeypatch, rows, max_words, min_count, percent, top):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = phrases.find_phrases(docs, max_words, min_count, percent, top)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, max_words, min_count, percent, top)


def test_no_texts_give_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.find_phrases(empty).count() == phrases.find_phrases(empty.union(spark.createDataFrame([(None,) * 4], SCHEMA))).count() == 0


def test_part_counts_cross_task_borders(spark):
    """One word begins nearly all phrases, so that its phrases fill several tasks."""
    pairs = spark.range(2000).select(F.array(F.lit("a"), F.format_string("w%04d", "id")).alias("words"), F.lit(1).alias("f"))
    ones = spark.createDataFrame([(["a"], 2000), (["b"], 7), (["b", "c"], 5)], "words array<string>, f int")
    table = pairs.union(ones).select(F.lit("en").alias("lang"), "words", F.col("f").cast("bigint"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counted = phrases.with_part_counts(table, "words", "left", 3)
        assert counted.select(F.spark_partition_id()).distinct().count() > 4
        found = {(r.words[0], r.left[0]) for r in counted.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {("a", 2000), ("b", 7)}
