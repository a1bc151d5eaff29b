"""Hashed character n-grams of a text, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed in slices of this many characters, which bounds memory.
SLICE = 1_000_000


def ngram_buckets(text: str, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Buckets (0 to 2**bits - 1) of every n-gram of the lower-case text, in slices.

    The text is read with one space before and after it, so n-grams also see where
    words start and end.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    for order in orders:
        for start in range(0, len(codes) - order + 1, SLICE):
            part = codes[start : start + SLICE + order - 1]
            h = part[: len(part) - order + 1] + np.uint32(order)
            for k in range(1, order):
                h = h * np.uint32(0x9E3779B1) + part[k : len(part) - order + 1 + k]
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - bits)
