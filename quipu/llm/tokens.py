"""Token ids of whole texts with a byte-level BPE vocabulary, cut into pieces of bounded length."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"  # same ids as the vocabulary of TOKENIZER
TOKENIZER = "byte_bpe_50k.json"  # also lists the added tokens, which have one id wherever a text holds them
END = 1  # id that closes a document
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space other than the plain space, and what shows a space that does not stand alone.
_SPACES = [chr(c) for c in (*range(0x9, 0xE), *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028,
                            0x2029, 0x202F, 0x205F, 0x3000)]
_CACHED = 400_000  # words kept by a Python worker
_BATCH = 1 << 22  # characters turned into pieces at a time


class WordEncoder(dict):
    """Ids, as little-endian 32-bit values, of words with the space before them; frequent words are looked up.

    The vocabulary never merges across a single space between two words, so texts can be encoded word by word.
    """

    def __init__(self, folder: str):
        import tiktoken
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
            self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in json.load(file)["added_tokens"]}
        self.cuts = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")

    def whole(self, text: str) -> bytes:
        return np.array(self.model.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(self) < _CACHED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return b"".join(self.added.get(part) or self.encode(part) for part in self.cuts.split(text))
        if "  " in text or any(s in text and (f" {s}" in text or f"{s} " in text) for s in _SPACES):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}  # one for each worker process, kept between tasks


def _pieces(folder: str, size: int):
    end = np.array([END], "<u4").tobytes()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(folder) or _encoders.setdefault(folder, WordEncoder(folder))
        names = ["id", "start", "length", "doc_tokens", "ids"]
        rows: list[tuple] = []
        held = 0
        for part in parts:
            for doc, text in zip(part.column("id"), part.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                rows += [(doc.as_py(), at, min(size, n - at), n, ids[4 * at:4 * (at + size)]) for at in range(0, n, size)]
                held += n
                if held > _BATCH // 4:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows, held = [], 0
        if rows:
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return run


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every text, close it with the id 1 and cut it into pieces of ``size`` ids; the last may be shorter.

    Returns the id, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens`` (ids of the document)
    and ``ids`` (little-endian unsigned 32-bit).  A null text counts as empty and so has one id.
    """
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _pieces(tokenizer_dir, size), "id long, start long, length long, doc_tokens long, ids binary"
    ).withColumnRenamed("id", id_column)
