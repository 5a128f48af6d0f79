"""Token files: exact round trips, in order and shuffled, and broken files."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from elevclim.llm import token_files
from elevclim.llm.token_ids import VOCABULARY
from elevclim.llm.web_archive import storage_address
from elevclim.session import workspace

SCHEMA = "doc_id bigint, text string, start string, path string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_files_give_back_every_document_in_order(spark, vocabulary):
    texts = ["One two, three.", None, "", "one " * 40_000, "One two, three.", "ça va <|endoftext|>"]
    rows = [(7 * i % 11 - 3, text, "x", "y") for i, text in enumerate(texts)] + [(None, "no id", None, None), (4, "same id", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    files = token_files.write_token_files(docs, vocabulary, workspace(spark, "tokens"), file_bytes=100)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(vocabulary)
    assert files.count() > 1 and len(found) == len(rows)
    ids = [r.doc_id for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    expected = {}
    for doc_id, text, *_ in rows:
        expected.setdefault(doc_id, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    for doc_id, sequences in expected.items():
        assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found if r.doc_id == doc_id) == sorted(sequences)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.n_tokens for r in found] == [len(r.ids) // 4 for r in found]

    shuffled = token_files.read_shuffled(files, seed=1).collect()
    assert sorted(shuffled, key=lambda r: r.start) == found
    wide = token_files.write_token_files(docs, vocabulary, workspace(spark, "tokens"), end_id=1 << 20)
    assert {np.frombuffer(r.ids, "<u4")[-1] for r in token_files.read_token_files(wide).collect()} == {1 << 20}
    assert shuffled == token_files.read_shuffled(files, seed=1).collect() != token_files.read_shuffled(files, seed=2).collect()


def test_no_documents_give_no_files(spark, vocabulary):
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), vocabulary, workspace(spark, "tokens"))
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0


@pytest.mark.parametrize("at", [0, 9, 14, 23])
def test_changed_bytes_are_noticed(at):
    frame = bytearray(token_files.framed(b"content 12"))
    assert token_files.read_frame(pa.BufferReader(bytes(frame))) == b"content 12"
    frame[at] ^= 1
    with pytest.raises(ValueError):
        token_files.read_frame(pa.BufferReader(bytes(frame)))


def test_shared_storage_addresses():
    assert storage_address("s3a://bucket/corpus") == "s3://bucket/corpus"
    assert storage_address("file:/shared/corpus") == "file:///shared/corpus"
    assert storage_address("/shared/corpus") == "/shared/corpus"
