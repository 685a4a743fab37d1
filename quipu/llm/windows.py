"""Whole texts as rows of fixed-length byte windows, and what the trained text models share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``size`` bytes, the last of each padded with zeros, and each text's first window.

    An empty text has one empty window.
    """
    counts = np.array([max(1, -(-len(t) // size)) for t in texts], np.int64)
    data = b"".join(t + bytes(n * size - len(t)) for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(data, np.uint8).reshape(-1, size), np.cumsum(counts) - counts


def text_batches(texts: list[bytes], most: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``most`` bytes together, with the place of the first."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(text) + 1
    if held:
        yield first, texts[first:]


def remainder(id_column: str, parts: int) -> Column:
    """A fixed split of documents into ``parts``: the checksum of the id's digits, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(parts))


def sampled(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """At most ``most`` distinct rows in a seeded random order, the same ones at every run."""
    return rows.distinct().orderBy(F.xxhash64(F.lit(seed), *rows.columns), *rows.columns).limit(most)


class Adam:
    """Gradient steps for a list of arrays, changed in place."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.means = [np.zeros_like(v) for v in values]
        self.squares = [np.zeros_like(v) for v in values]

    def apply(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        rate = self.rate * (1 - 0.999 ** self.step) ** 0.5 / (1 - 0.9 ** self.step)
        for v, g, m, s in zip(self.values, gradients, self.means, self.squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * m / (np.sqrt(s) + 1e-8)
