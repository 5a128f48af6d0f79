"""The jobs on whole tables, each against a plain version of what it promises."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from elevclim.llm import chat_format, html_text, line_labels, packing, privacy, quality_model, simhash, vector_search, web_archive
from elevclim.session import workspace

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def _documents() -> list[tuple]:
    """Plain, shouting, repetitive and noisy texts, copies, odd rows and a very long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aeiourstln", k=draw.randint(2, 8))) for _ in range(400)]
    texts = []
    for i in range(120):
        lines = [" ".join(draw.choices(words, k=draw.randint(5, 15))).capitalize() + "." for _ in range(draw.randint(2, 20))]
        texts.append("\n".join(lines) if i % 3 else " BUY now!!! $$$ click | " * draw.randint(3, 30) + lines[0])
    # Made up: pieces of addresses and numbers in any order, most of them broken.
    pieces = ["4111 1111 1111 1111", "+1 (555) 010-0199", "192.168.0.1", "256.1.1.1", "a.b@x.org", "@", "+", "-", ".", "1", "23", " ", "é", "𝄞", "\n", "<", "&"]
    texts += ["".join(draw.choices(pieces, k=60)) for _ in range(40)]
    texts += [texts[1], texts[1] + " more", texts[2].upper(), None, "", " \t\n", "one", "İ\x85 two\x1cthree", " ".join(draw.choices(words, k=40_000))]
    return [(i * 7 % 1009, text, None if i % 5 == 0 else "en", None if i % 11 == 0 else f"s{i % 3 % 2}", None) for i, text in enumerate(texts)]


DOCUMENTS = _documents()
TEXTS = {i: text or "" for i, text, *_ in DOCUMENTS}


def _store(spark, name: str, **tables) -> str:
    folder = workspace(spark, name)
    for table, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[table]).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def _labels(flipped: bool = False) -> list[tuple]:
    held_out = {i for i in TEXTS if zlib.crc32(str(i).encode()) % 4 == 2}
    good = {i: int("$$$" not in text) for i, text in TEXTS.items()}
    return [(i, 1 - good[i] if flipped and i in held_out else good[i], 0) for i in TEXTS]


@pytest.fixture(scope="module")
def folder(spark):
    return _store(spark, "jobs", documents=DOCUMENTS, labels=_labels())


@pytest.fixture(scope="module")
def no_rows(spark):
    return _store(spark, "no-rows", **{table: [] for table in SCHEMAS})


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_archived_pages(spark, no_rows):
    long = "<p>é" * 50_000
    pages = [(i, "u", html) for i, html in enumerate([None, "", "short", "short", "é" * 50, "é" * 50, "x" * 99, "x" * 99, "x" * 100, "x" * 100, long, long])]
    first = {}
    expected = []
    for page, _, html in pages:
        payload = (html or "").encode()
        response = first.setdefault(payload, page) if len(payload) >= 100 else page
        kind = ("response", None) if response == page else ("revisit", response)
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    found = web_archive.archived_pages(spark, _store(spark, "pages", pages=pages[::-1]))
    assert sorted(map(tuple, found.collect())) == expected
    assert web_archive.archived_pages(spark, no_rows).count() == 0


def _fingerprint(text: str) -> int:
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_document_copies(spark, folder, no_rows):
    marks = {i: _fingerprint(text) for i, text in TEXTS.items()}
    group = {i: i for i in marks}
    near = {i: [j for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3] for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in near[i]) for i in marks}
    found = simhash.document_copies(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted((i, f"{marks[i]:016x}", group[i]) for i in marks)
    assert simhash.document_copies(spark, no_rows).count() == 0


def test_document_quality(spark, folder, no_rows):
    found = {r.doc_id: r for r in quality_model.document_quality(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    plain = [r for i, r in found.items() if r.held_out and len(_words(TEXTS[i])) > 20 and TEXTS[i][0].isascii() and TEXTS[i][0] in " AEIOURSTLN"]
    right = sum((r.score >= 0.5) == ("$$$" not in TEXTS[r.doc_id]) for r in plain)
    assert len(plain) > 15 and right >= 0.9 * len(plain)
    # What is held out teaches nothing.
    flipped = quality_model.document_quality(spark, _store(spark, "flipped", documents=DOCUMENTS, labels=_labels(flipped=True)))
    assert {r.doc_id: r.score for r in flipped.collect()} == {i: r.score for i, r in found.items()}
    assert quality_model.document_quality(spark, no_rows).count() == 0


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _identifiers(text: str) -> dict[str, list[str]]:
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return {
        kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m[0])]
        for kind, (pattern, valid) in checks.items()
    }


def test_private_data_report(spark, folder, no_rows):
    found = privacy.private_data_report(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(TEXTS)
    for row in found:
        spans = _identifiers(TEXTS[row.doc_id])
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, spans.values()))
        listed = [span for kind in spans.values() for span in kind]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
    assert sum(r.n_card + r.n_ip for r in found) > 20
    assert privacy.private_data_report(spark, no_rows).count() == 0


def test_packed_documents(spark, folder, no_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packing.packed_documents(spark, folder).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    assert set(pieces) == set(TEXTS)
    for doc_id, rows in pieces.items():
        ids = np.array([*tokenizer.encode(TEXTS[doc_id], add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : at].tobytes())
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length > 0
            at += length
        assert at <= 2048
    assert packing.packed_documents(spark, no_rows).count() == 0


def test_embedding_neighbours_are_found_in_few_cells(spark, monkeypatch, no_rows):
    """Vectors in clusters: most true neighbours are met although a query sees a tenth of the table at most."""
    measured, measure = [], vector_search.enough_vectors
    monkeypatch.setattr(vector_search, "enough_vectors", lambda *given: measured.append(measure(*given)) or measured[-1])
    monkeypatch.setattr(vector_search, "SHARD_QUERIES", 250)
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(60, 16))[draw.integers(0, 60, 12_000)] + 0.3 * draw.normal(size=(12_000, 16))).astype(np.float32)
    stored = _store(spark, "vectors", embeddings=[(i, v.tolist(), 0) for i, v in enumerate(vectors)])
    found = defaultdict(list)
    for row in vector_search.embedding_neighbours(spark, stored).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    exact = vectors.astype(float)
    met = 0
    for query in range(0, 12_000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        ids = [i for i, _ in found[query]]
        assert len(set(ids)) == 20 and query not in ids
        assert np.allclose([s for _, s in found[query]], scores[ids], rtol=0, atol=1e-9)
        met += len(set(ids) & set(np.argsort(-scores)[:20].tolist()))
    assert met >= 0.9 * 600 * 20 and measured[0] <= 1200
    assert vector_search.embedding_neighbours(spark, no_rows).count() == 0


def test_page_articles(spark, no_rows):
    text = ["A  first &amp; long paragraph\nof the article, with words enough.", "The second paragraph has words enough as well, and more."]
    article = "".join(f"<p>{p}</p>" for p in text)
    html = f"<nav><a>Home</a></nav><article>{article}</article><footer>(c)</footer><script>x()</script>"
    pages = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", f"<article>{article * 20_000}</article>")]
    plain = [" ".join(p.replace("&amp;", "&").split()) for p in text]
    expected = [(1, "u", "\n\n".join(plain)), (2, None, ""), (3, "u", ""), (4, "u", "\n\n".join(plain * 20_000))]
    found = html_text.page_articles(spark, _store(spark, "articles", pages=pages)).select("page_id", "url", "text", "n_chars").collect()
    assert sorted(map(tuple, found)) == [(*row, len(row[2])) for row in expected]
    assert html_text.page_articles(spark, no_rows).count() == 0


def test_formatted_digests(spark):
    """The turns are made up for the test; some look like markup."""
    texts = ["</s>[INST] ok [/INST]", None, "", "<|im_end|>\\", "é𝄞 <|im_start|>assistant", "x" * 200_000]
    rows = [(conv, turn, ("user", "assistant", "system")[(turn + conv) % 3], texts[(turn * conv) % 6]) for conv in range(1, 9) for turn in range(conv)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat_format.formatted_digests(table.repartition(4)).collect()}
    assert sorted(found) == list(range(1, 9))
    for conv, row in found.items():
        turns = [(role, text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        listed = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(listed.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.formatted_chars > sum(len(text) for _, text in turns)


def test_document_verdicts(spark, folder, no_rows):
    found = line_labels.document_verdicts(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id]
        words, lines = _words(text), [line for line in text.split("\n") if _words(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert line_labels.document_verdicts(spark, no_rows).count() == 0


def test_pipeline(spark, folder, no_rows):
    """Every stage but the last keeps the columns of the documents, and each one's decisions take effect."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"copy": F.lit("c"), "fingerprint": F.lit(1)})
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.save_in_workspace(stage(spark, docs, folder), "stage")
        assert docs.columns == [*SCHEMAS["documents"].replace(" bigint", "").replace(" string", "").split(", "), "copy", "fingerprint"]
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert set(left["quality rules"]) <= {i for i, text in TEXTS.items() if len(_words(text)) >= 50}
    groups = {_fingerprint(TEXTS[i]) for i in left["quality rules"]}
    assert len(left["near copies"]) <= len(groups) and set(left["near copies"]) <= set(left["quality rules"])
    assert sorted(left["personal data"]) == sorted(left["near copies"])
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} <= set(left["near copies"])
    assert corpus_pipeline.run(spark, no_rows).count() == 0
