"""Token ids of many texts at once, by a tokenizer that encodes each word alone."""

from __future__ import annotations

import json
import os
from itertools import chain, repeat
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from elevclim.llm.words import WORD, byte_kinds, cut_words

VOCABULARY = "word_bpe_49k.json"

# Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000

# Words are also cut between letters and marks, so that "end" and "end." share their ids. Characters
# beyond ASCII can be either, and an apostrophe can belong to the letters after it: no cut beside them.
LETTER, MARK = WORD + 1, WORD + 2
_UNIT_KINDS = byte_kinds(WORD, gap=b" \t\n\r\v\f")
_UNIT_KINDS[[i for i in range(128) if chr(i).isalpha()]] = LETTER
_UNIT_KINDS[[i for i in range(33, 127) if not chr(i).isalpha() and chr(i) != "'"]] = MARK


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in vocabularies of bytes: printable Latin-1 characters
    for themselves, the characters from 256 on for the other bytes in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class _IdTable:
    """Remembers the ids of each of many strings, one after the other in a growing array."""

    def __init__(self) -> None:
        self.places: dict = {}
        self._ends = np.zeros(1 << 16, np.int64)
        self._ids = np.zeros(1 << 18, np.uint32)

    def add(self, keys: list, ids: list[list[int]]) -> None:
        n = len(self.places)
        used = self._ends[n]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        if n + len(keys) >= len(self._ends):
            self._ends = np.resize(self._ends, 2 * (n + len(keys)))
        if used + counts.sum() > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (used + counts.sum()))
        self._ends[n + 1 : n + 1 + len(keys)] = used + np.cumsum(counts)
        self._ids[used : used + counts.sum()] = np.fromiter(chain.from_iterable(ids), np.uint32)
        self.places.update(zip(keys, range(n, n + len(keys))))

    def gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the strings at these places, one after the other, and the count of each."""
        starts = self._ends[at]
        counts = self._ends[at + 1] - starts
        done = np.cumsum(counts)
        return self._ids[np.repeat(starts - done + counts, counts) + np.arange(counts.sum())], counts


class WordEncoder:
    """Token ids of texts, for vocabularies of byte pairs that mark the ends of words.

    Such a tokenizer cuts a text into parts, such as words and runs of marks, and encodes each alone.
    Most words repeat: each is encoded once and looked up after that.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        described = json.loads(vocabulary)
        self._parts = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = [token["content"] for token in described["added_tokens"]]
        self._characters = _byte_characters()
        self._words = _IdTable()

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _part_ids(self, part: str) -> list[int]:
        as_bytes = part.encode().decode("latin-1").translate(self._characters)
        return [token.id for token in self._tokenizer.model.tokenize(as_bytes)]

    def _normal_forms(self, texts: list[str]) -> list[str]:
        """The texts, none with white space, as the tokenizer normalizes them. A-Z are in lower case."""
        forms = list(texts)
        unsure = [i for i, t in enumerate(texts) if not (t.isascii() or t == t.lower() and is_normalized("NFC", t))]
        if unsure:
            normal = self._tokenizer.normalizer.normalize_str(" ".join(texts[i] for i in unsure)).split(" ")
            for i, form in zip(unsure, normal):
                forms[i] = form
        return forms

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        if " ".join(texts).split() != texts:
            # White space beyond ASCII cuts a word.
            odd = {i for i, text in enumerate(texts) if text.split() != [text]}
            self._words.add([words[i] for i in odd], [self._whole(texts[i]) for i in odd])
            words = [word for i, word in enumerate(words) if i not in odd]
            texts = [text for i, text in enumerate(texts) if i not in odd]
        if texts:
            forms = self._normal_forms(texts)
            model = self._tokenizer.model.tokenize
            ids = [
                [token.id for token in model(form)] if form.isascii() and form.isalpha()
                else self._part_ids(form) if form.isalpha()
                else [i for part in self._parts.findall(form) for i in self._part_ids(part)]
                for form in forms
            ]
            self._words.add(words, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none), one after the other, and the number of each text's ids."""
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        if special.any():
            # Special tokens are not cut into words.
            each = [
                np.array(self._whole(text.as_py()), np.uint32) if s else self.encode(texts.slice(i, 1))[0]
                for i, (text, s) in enumerate(zip(texts, special))
            ]
            return np.concatenate(each), np.array(list(map(len, each)), np.int64)
        if len(self._words.places) > REMEMBERED_WORDS:
            self._words = _IdTable()
        cut = cut_words(texts, _UNIT_KINDS, apart=[(LETTER, MARK)])
        coded = cut.words.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self._words.places.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(at < 0).tolist()
        if unknown:
            self._learn([words[i] for i in unknown])
            at[unknown] = [self._words.places[words[i]] for i in unknown]
        ids, counts = self._words.gather(at[coded.indices.to_numpy()])
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[cut.text_ends], prepend=0)


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    if hash(vocabulary) not in _encoders:
        _encoders[hash(vocabulary)] = WordEncoder(vocabulary)
    return _encoders[hash(vocabulary)]
