"""Word shingles of whole texts as 64-bit hashes.

Words are the runs between ASCII white space, with A-Z lower-cased.  Texts are hashed in NumPy over a whole batch at a
time: a running sum of position-weighted byte values gives every word's hash from two of its entries.  Two different
shingles share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20  # bytes hashed at a time, which bounds the memory whatever the length of a text
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(12).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(int(_BASE), _BLOCK)
_DOWN = _powers(pow(int(_BASE), -1, 2**64), _BLOCK)


def _hash_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a block that neither starts nor ends inside a word."""
    up, down = (_UP, _DOWN) if len(block) <= _BLOCK else (
        _powers(int(_BASE), len(block)), _powers(pow(int(_BASE), -1, 2**64), len(block)))
    inside = np.concatenate(([False], ~_SPACE[block], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[block] * up[:len(block)], dtype=np.uint64)))
    return starts, mixed((total[ends] - total[starts]) * down[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, one after the other, and the bounds of each text's words (one more than texts)."""
    joined = b" ".join(texts).lower()
    data = np.frombuffer(joined, np.uint8)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):  # cut at white space; a longer word stretches the block
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            while not len(gaps) and end < len(data):
                gaps = np.flatnonzero(_SPACE[data[end:end + _BLOCK]]) + end - at
                end = min(end + _BLOCK, len(data))
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        s, h = _hash_block(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's bounds.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    full = np.maximum(len(words) - size + 1, 0)
    sums = np.zeros(full, np.uint64)
    for j in range(size):
        sums += words[j:j + full] * _PLACES[j]
    sums = mixed(sums)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(made)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    long = counts >= size
    # Positions of the shingles of long texts among all runs, text after text.
    shift = np.repeat(bounds[:-1][long] - (np.cumsum(made[long]) - made[long]), made[long])
    source = shift + np.arange(len(shift))
    out[np.repeat(long, made)] = sums[source]
    for i in np.flatnonzero(~long & (counts > 0)):
        own = words[bounds[i]:bounds[i + 1]]
        out[ends[i] - 1] = mixed(np.array([(own * _PLACES[:len(own)]).sum(dtype=np.uint64)
                                           + np.uint64(len(own))], np.uint64))[0]
    return out, np.concatenate(([0], ends))


def shingle_sets(texts: list[bytes], size: int):
    """Per text the sorted distinct shingle hashes."""
    values, bounds = shingle_hashes(*word_hashes(texts), size)
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = np.sort(values[a:b])
        yield own[np.concatenate(([True], own[1:] != own[:-1]))] if b > a else own


def batches(texts: list[bytes | None], max_bytes: int = _BLOCK):
    """Runs of texts of about ``max_bytes`` together (null counts as empty), as (first position, texts)."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if run and size + len(text) > max_bytes:
            yield first, run
            first, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run
