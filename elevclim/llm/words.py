"""Cut columns of texts into words with array operations, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kinds of bytes: between words, between words of different pieces, and inside words (this and above).
GAP, BREAK, WORD = 0, 1, 2
_KINDS = 8

_LOWER = bytes(range(256)).lower()


@dataclass
class Cut:
    """The words of some texts, A-Z in lower case, in order.

    ``text_ends`` counts the words up to the end of each text. Two words in a row lie in the same piece
    of the same text if their ``pieces`` are equal.
    """

    words: pa.BinaryArray
    text_ends: np.ndarray
    pieces: np.ndarray


def byte_kinds(inside: int, **others: bytes) -> np.ndarray:
    """Kind of each byte value: ``inside``, but for the bytes given as ``gap`` and ``piece``."""
    kinds = np.full(256, inside, np.uint8)
    kinds[list(others.get("gap", b""))] = GAP
    kinds[list(others.get("piece", b""))] = BREAK
    return kinds


def cut_words(texts: pa.Array, kinds: np.ndarray, apart: Iterable[tuple[int, int]] = ()) -> Cut:
    """Cut texts (null: empty) at bytes that lie between words, and between the kinds of ``apart``.

    ``kinds`` gives the kind of each byte value. Bytes from 128 up must share one kind, so that no
    character is cut.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    begins = np.zeros((_KINDS, _KINDS), bool)
    begins[:WORD, WORD:] = True
    for one, other in apart:
        begins[one, other] = begins[other, one] = True

    kind = np.frombuffer(data.tobytes().translate(kinds.tobytes()), np.uint8)
    before = np.zeros(len(kind) + 1, np.uint8)
    before[1:] = kind * np.uint8(_KINDS)
    before[offsets] = 0
    starts = np.flatnonzero(begins.ravel()[before[:-1] + kind])
    inside = kind >= WORD
    # A word ends before the next one or before the next byte outside words.
    ends = inside.copy()
    ends[:-1] = inside[:-1] & ~inside[1:]
    ends[starts[starts > 0] - 1] |= inside[starts[starts > 0] - 1]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] |= inside[last]
    lengths = np.flatnonzero(ends) - starts + 1
    letters = data[inside].tobytes().translate(_LOWER)
    word_offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(lengths, out=word_offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(word_offsets), pa.py_buffer(letters)])
    text_ends = np.searchsorted(starts, offsets[1:])
    pieces = np.searchsorted(np.flatnonzero(kind == BREAK), starts)
    pieces += np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    return Cut(words, text_ends, pieces)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``n_bytes`` of text, never more than one text beyond that."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // n_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)
