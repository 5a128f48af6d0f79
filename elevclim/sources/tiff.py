"""Decode the first band of uncompressed TIFF images and their position on the map."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Tags of the image directory that matter here.
WIDTH, HEIGHT, BITS, COMPRESSION, OFFSETS, SAMPLES, STRIP_ROWS, BYTES = 256, 257, 258, 259, 273, 277, 278, 279
PLANES, FORMAT, PIXEL_SIZE, TIE_POINT = 284, 339, 33550, 33922

# Letters and sizes of the number types that these tags use.
_NUMBERS = {3: ("H", 2), 4: ("I", 4), 12: ("d", 8)}
# By bits and sample format (1 is unsigned, the default).
_SAMPLES = {(32, 3): "f4", (16, 2): "i2", (16, 1): "u2"}


@dataclass
class Image:
    """The first band of an image, read strip by strip.

    ``place`` holds ``x`` and ``y`` of the centre of the first pixel and the width and height of a pixel,
    None without both position tags.
    """

    width: int
    height: int
    place: tuple[float, float, float, float] | None
    _strips: list[memoryview]
    _strip_rows: int
    _sample: str
    _samples: int

    def strips(self) -> Iterator[np.ndarray]:
        """Rows of pixels, from the first row on."""
        for i, strip in enumerate(self._strips):
            rows = min(self._strip_rows, self.height - i * self._strip_rows)
            yield np.frombuffer(strip, self._sample, rows * self.width * self._samples).reshape(rows, self.width, -1)[:, :, 0]


def _directory(content: bytes) -> tuple[str, dict[int, tuple]]:
    """Byte order and the numbers of each tag."""
    order = {b"II*\0": "<", b"MM\0*": ">"}.get(bytes(content[:4]))
    if order is None:
        raise ValueError("not a TIFF image")
    start = struct.unpack_from(f"{order}I", content, 4)[0]
    tags = {}
    for i in range(struct.unpack_from(f"{order}H", content, start)[0]):
        at = start + 2 + 12 * i
        tag, kind, count = struct.unpack_from(f"{order}HHI", content, at)
        if kind in _NUMBERS:
            letter, size = _NUMBERS[kind]
            place = at + 8 if count * size <= 4 else struct.unpack_from(f"{order}I", content, at + 8)[0]
            tags[tag] = struct.unpack_from(f"{order}{count}{letter}", content, place)
    return order, tags


def _place(tags: dict[int, tuple]) -> tuple[float, float, float, float] | None:
    if len(tags.get(PIXEL_SIZE, ())) < 2 or len(tags.get(TIE_POINT, ())) < 5:
        return None
    (width, height), (i, j, _, x, y) = tags[PIXEL_SIZE][:2], tags[TIE_POINT][:5]
    return x + (0.5 - i) * width, y - (0.5 - j) * height, width, height


def open_image(content: bytes) -> Image:
    """The image in ``content``. ValueError if its header or the pixels of band 1 are not there in full.

    Samples are 32-bit floats or 16-bit integers, in either byte order. The bands of a pixel stand side by
    side, or each band has its own strips.
    """
    try:
        order, tags = _directory(content)
        width, height = tags[WIDTH][0], tags[HEIGHT][0]
        apart = tags.get(PLANES, (1,))[0] == 2
        samples = 1 if apart else tags.get(SAMPLES, (1,))[0]
        sample = _SAMPLES.get((tags[BITS][0], tags.get(FORMAT, (1,))[0]))
        if sample is None or tags.get(COMPRESSION, (1,))[0] != 1 or len(set(tags[BITS][:samples])) > 1:
            raise ValueError("unsupported samples or compression")
        strip_rows = min(height, tags.get(STRIP_ROWS, (height,))[0])
        count = -(-height // strip_rows)
        strips = [memoryview(content)[at : at + size] for at, size in zip(tags[OFFSETS][:count], tags[BYTES][:count], strict=True)]
        row = width * samples * int(sample[1])
        needed = [row * min(strip_rows, height - i * strip_rows) for i in range(count)]
        if len(strips) < count or any(len(strip) < size for strip, size in zip(strips, needed)):
            raise ValueError("pixels are missing")
        return Image(width, height, _place(tags), strips, strip_rows, order + sample, samples)
    except (struct.error, KeyError, IndexError, ZeroDivisionError) as fault:
        raise ValueError(f"broken image: {fault!r}") from fault


def first_band(content: bytes) -> np.ndarray:
    """Band 1 as rows of pixels; see :func:`open_image`."""
    return np.concatenate(list(open_image(content).strips()))
