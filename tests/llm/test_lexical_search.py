"""Lexical search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from elevclim.llm import lexical_search

DOCUMENT = "doc_id bigint, text string, item_id string, score string"


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in found)


def brute_force(docs, queries, top):
    held = [(doc_id, _terms(text)) for doc_id, text, *_ in docs]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    documents, length = len(held), sum(sum(terms.values()) for _, terms in held)
    df = Counter(term for _, terms in held for term in terms)
    found = []
    for item, text in queries:
        scored = []
        for doc_id, terms in held:
            m = 25 + 75 * sum(terms.values()) * documents // length
            score = sum(
                times * math.floor(1000 * math.log((2 * documents + 2) / (2 * df[term] + 1))) * (10**9 * terms[term] // (1000 * terms[term] + 8 * m))
                for term, times in _terms(text).items()
                if term in terms
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return found


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "THE", "a_b", "x-1", "ﬀ", "\x00y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([1, 5, 30, 200]))) for _ in range(400)]
    docs = [(i * 37 % 400, text, "x", "y") for i, text in enumerate(texts)]
    docs += [docs[5], (None, texts[7], None, None), (900, None, None, None), (901, "", None, None), (902, "?!", None, None), (903, "w1 the " * 30_000, None, None)]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(40)]
    return docs, [*queries, queries[3], (50, None), (51, "unknown"), (None, "w3 w3 w3 the")]


@pytest.mark.parametrize("block, splits, at_once", [(1 << 14, 256, 10_000), (50, 1, 20)])
def test_results_equal_brute_force(spark, monkeypatch, tables, block, splits, at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "SPLITS", splits)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    docs, queries = tables
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, DOCUMENT).repartition(3), spark.createDataFrame(queries, "item_id bigint, text string")
    )
    order = lambda row: tuple((value is not None, value or 0) for value in row)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(brute_force(docs, queries, 10), key=order)


def test_empty_tables_give_no_results(spark, tables):
    docs, queries = spark.createDataFrame(tables[0], DOCUMENT), spark.createDataFrame(tables[1], "item_id bigint, text string")
    assert lexical_search.search_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0)).count() == 0


def test_search_looks_at_few_documents():
    """Bounds leave out intervals without the rare terms: most documents are never scored."""
    draw = np.random.default_rng(0)
    doc = np.concatenate([np.arange(5000), draw.choice(5000, 40, replace=False)])
    term = np.repeat([0, 1], [5000, 40])
    impact = np.concatenate([draw.integers(1, 10, 5000), draw.integers(1000, 2000, 40)])
    index, scored = lexical_search.BlockIndex(term, doc, impact, 5000), []
    bounds = index._bounds
    index._bounds = lambda first, *rest: scored.append(len(first)) or bounds(first, *rest)
    found, scores = index.search(np.array([0, 1]), np.array([1, 1]), 10)
    total = np.bincount(doc, impact)
    assert found.tolist() == np.lexsort((np.arange(5000), -total))[:10].tolist() and sum(scored) < 1000
