"""Document operators against brute force, on small rows with odd ones among them."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from elevclim.llm import line_labels, mixing, packing, privacy, quality_model, simhash, token_ids

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, copy string"


def _text(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeiourstln", k=draw.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null and empty values, a long text, a repeated row, clashing columns."""
    texts = [_text(i) for i in range(40)] + [_text(1), _text(1) + " more", _text(2).upper(), None, "", "one", _text(99, 30_000)]
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, _text(4), None, "s1", None, None, None)], DOCUMENT)


def test_near_duplicates_equal_brute_force(docs):
    for part_size in (8192, 4):
        found = simhash.near_duplicates(docs, part_size=part_size).collect()
        marks = {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id is not None}
        group = {i: i for i in marks}
        for _ in marks:
            group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
        assert len(found) == docs.count()
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
        assert [r.component_id for r in found if r.doc_id is None] == [4]
    assert marks[43] == marks[44] == 0


def test_rows_of_large_groups_of_copies_get_their_label(spark):
    texts = [_text(i % 3 if i < 90 else i) for i in range(100)]
    docs = spark.createDataFrame([(1000 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, part_size=20).collect()}
    assert found == {1000 - i: 1000 - (87 + i % 3 if i < 90 else i) for i in range(100)}


def test_large_groups_are_linked_within_the_radius():
    draw = np.random.default_rng(1)
    near = np.uint64(draw.integers(0, 1 << 62)) ^ (np.uint64(1) << draw.integers(0, 64, 300).astype(np.uint64))
    marks = np.concatenate([near, draw.integers(0, 1 << 62, 200).astype(np.uint64)])
    a, b = simhash._compare_groups(np.zeros(500, int), np.full(500, 2), marks, 3)
    assert sorted(a.tolist()) == list(range(1, 300)) and set(b.tolist()) == {0}


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert 1 in ids and 40 not in ids and 42 not in ids and ids.count(3) == 1 and 43 in ids and 44 not in ids


def test_text_counts_and_verdicts(docs):
    model = line_labels.train([])
    for row in line_labels.judge_documents(docs, model).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.kept == (len(words) >= 50)
    assert line_labels.repeated_words(b"a b c x a b c y a b".split()) == 6
    assert line_labels.judge("a\na\n\n\nb\na", model)[3] == 2
    assert line_labels.keep_content(docs, model).columns == docs.columns


def test_line_labels_match_enumeration():
    draw = np.random.default_rng(0)
    for _ in range(20):
        emitted, step = draw.normal(size=(6, 2)), draw.normal(size=(2, 2))
        paths = [[n >> i & 1 for i in range(6)] for n in range(64)]
        scores = [emitted[range(6), p].sum() + step[p[:-1], p[1:]].sum() for p in paths]
        assert line_labels.best_labels(emitted, step).astype(int).tolist() == paths[int(np.argmax(scores))]


def test_trained_models_tell_held_out_documents_apart(spark):
    clean = [(i, _text(i), 1) for i in range(60)]
    junk = [(100 + i, _text(i + 500).replace(" ", "*** ") + "\n" + _text(i).upper(), 0) for i in range(60)]
    table = spark.createDataFrame(clean + junk, "doc_id long, text string, quality int")
    learned = table.where("doc_id % 3 > 0").select("doc_id", "quality")
    held_out = table.where("doc_id % 3 = 0")
    scored = quality_model.score_documents(held_out, quality_model.learn_quality(table, learned))
    assert scored.join(table, "doc_id").where("predicted <> quality").count() == 0
    kept = line_labels.keep_content(held_out, line_labels.fit_line_model(table, learned))
    assert {r.quality for r in kept.collect()} == {1} and kept.count() == 20
    no_evidence = quality_model.score_documents(table, quality_model.learn_quality(table, learned.limit(0)))
    assert {r.score for r in no_evidence.collect()} == {0.5}


def test_long_and_repeated_documents_teach_a_bounded_part(spark, monkeypatch):
    rows = [(1, "\n".join(f"line {i} of many" for i in range(500))), (2, "short\ntext"), (2, "short\nother"), (2, None)]
    docs, seen = spark.createDataFrame(rows, "doc_id long, text string"), []
    monkeypatch.setattr(line_labels, "train", lambda sequences: seen.extend(sequences))
    line_labels.fit_line_model(docs, docs.selectExpr("doc_id", "1 as quality").distinct(), max_lines=40)
    assert sorted(len(lines) for lines, _ in seen) == [2, 40]


def test_pieces_hold_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces = packing.pack_documents(docs, path, capacity=256).collect()
    tokenizer, texts = Tokenizer.from_file(path), {r.doc_id: r.text for r in docs.collect()}
    for doc_id in (0, 43, 46):
        own = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == doc_id)
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert [i for _, piece in own for i in piece] == [*ids, 1]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [start for start, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256


@pytest.mark.parametrize("remembered", [token_ids.REMEMBERED_WORDS, 3])
def test_word_ids_equal_the_tokenizer(monkeypatch, remembered):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = ["It's a\x1cb <|endoftext|>y 12 Ünï é", None, "", "a b c don't!! ", "İ ΑΣ 'S", "x" * 3000, "\xa0a b\x85", "c\x85d \x1c", "<|ENDOFTEXT|> …,a ,… Á .̸ --'s x'-y"]
    tokenizer = Tokenizer.from_str(vocabulary)
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", remembered)
    encoder = token_ids.WordEncoder(vocabulary)
    for again in (texts, texts[:1], ["b c d e f", *texts[::-1]], texts):
        ids, counts = encoder.encode(pa.array(again, pa.string()))
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in again]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(map(len, expected))


def test_mix_follows_target_weights(spark):
    table = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("abc").alias("text"), F.expr("CASE WHEN id < 3000 THEN 'big' WHEN id < 3900 THEN 'mid' END").alias("source")
    )
    mixed = mixing.mix_sources(table, {"big": 1.0, None: 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", None} and all(abs(n - 2000) < 250 for n in counts.values())
    assert mixed.columns == [*table.columns, "copy"]
    assert mixing.mix_sources(table.limit(0)).count() == 0


# Made up for the test: no address, number or card below belongs to anyone.
PRIVATE = [
    "a@b.com_x@y.com and c@d.e.f@g.h", "1.2.3.4.5 300.1.1.1 001.002.003.0255", "é😀 joe@x.org 4041894974608795,4041894974608796",
    None, "", "+12345678 +1 (269) 555-3296 4524132264652876", " ".join(f"u{i}@ex.com" for i in range(700)), "9" * 3000,
]


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def test_identifiers_equal_plain_search(spark):
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda d, m: 16 <= len(d) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda d, m: 8 <= len(d) <= 15),
    }
    table = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    words = spark.createDataFrame([("joe", 0.95)], "word string, share double")
    for row in privacy.find_private_data(table, words).collect():
        text = PRIVATE[row.doc_id] or ""
        expected = [
            (privacy.KINDS.index(kind), m.start(), m.end())
            for kind, (pattern, valid) in plain.items()
            for m in re.finditer(pattern, text)
            if valid(re.sub("[^0-9]", "", m[0]), m[0])
        ]
        assert [tuple(s) for s in row.identifiers] == expected
    masked = {r.doc_id: r.text for r in privacy.mask_private_data(table, words).collect()}
    assert masked[2] == "é😀 <EMAIL> <CARD>,4041894974608796" and masked[3] is None and "4524" not in masked[5]


def test_words_that_give_an_identifier_away(spark):
    # Made up for the test.
    lines = [f"{_text(i, 8)} Quillon wrote from q@ex.org then {_text(i + 50, 8)}" for i in range(5)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*lines, *(f"then wrote from {_text(i)}" for i in range(60, 160))])], "doc_id long, text string")
    assert [r.word for r in privacy.revealing_words(table).collect()] == ["quillon"]


def test_words_near_rare_identifiers(spark):
    # Made up for the test: a name beside an address seen twice, one within an address seen once, one beside four
    # identifiers seen once, and an edited copy of a passage, whose rare words are harmless.
    copied = f"{_text(900, 12)} 203.0.113.9 {_text(901, 12)}"
    lines = [
        *(f"{_text(i, 20)} Quillon wrote from q@ex.org then {_text(i + 50, 20)}" for i in range(2)),
        f"{_text(10, 20)} Brandauer wrote from t.brandauer@ex.org then {_text(11, 20)}",
        *(f"{_text(i, 20)} Ostrowski wrote from 198.51.100.{i} then {_text(i + 50, 20)}" for i in range(20, 24)),
        copied,
        copied + " edited",
    ]
    lines += [f"{_text(i, 20)}\nPermitted use only\n198.18.0.1 {_text(i + 50, 20)}" for i in range(30, 33)]
    others = [f"then wrote from {_text(i)}\nPermitted use only" for i in range(100, 1100)]
    table = spark.createDataFrame(list(enumerate([*lines, *others])), "doc_id long, text string")
    assert sorted(r.word for r in privacy.revealing_words(table).collect() if r.share >= 0.75) == ["brandauer", "quillon"]
    assert sorted(r.word for r in privacy.revealing_words(table, threshold=0.75).collect()) == ["brandauer", "ostrowski", "quillon"]
