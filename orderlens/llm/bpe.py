"""Byte-level BPE encoding and decoding of whole texts.

A tokenizer file (the JSON format of the ``tokenizers`` library) gives the
vocabulary and the order of merges. Encoding splits a text into pieces and
merges each piece's bytes: a priority queue holds the mergeable pairs by rank
over a doubly linked list of symbols, and entries whose symbols have changed
meanwhile are skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces that merges never cross: contractions, words, numbers, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Distinct pieces whose ids a worker remembers before it starts anew.
REMEMBERED_PIECES = 800_000


def byte_letters() -> dict[str, int]:
    """Letter that stands for each byte in the vocabulary: printable bytes for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairTokenizer:
    """Encoder and decoder for one tokenizer file's text."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        letters, vocabulary = byte_letters(), read["model"]["vocab"]
        self.added = {x["content"]: x["id"] for x in read["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(read["model"]["merges"]):
            first, second = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocabulary[first] << 32 | vocabulary[second], rank)
            self.merged.append(vocabulary[first + second])
        self.strings = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, i in vocabulary.items():
            self.strings[i] = bytes(letters[c] for c in token)
        for token, i in self.added.items():
            self.strings[i] = token.encode()
        self.remembered: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece after all merges, lowest rank first, leftmost first among equals."""
        symbols: list[int] = [self.byte_ids[b] for b in piece]
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        # An entry is the pair's rank and, in the low 32 bits, the place of its first symbol.
        queue = [
            rank << 32 | at
            for at in range(n - 1)
            if (rank := rank_of(symbols[at] << 32 | symbols[at + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            at, rank = entry & 0xFFFFFFFF, entry >> 32
            gone = after[at]
            if gone < 0 or symbols[at] < 0 or rank_of(symbols[at] << 32 | symbols[gone]) != rank:
                continue
            symbols[at], symbols[gone] = merged[rank], -1
            after[at] = following = after[gone]
            if following >= 0:
                before[following] = at
                if (rank := rank_of(symbols[at] << 32 | symbols[following])) is not None:
                    heappush(queue, rank << 32 | at)
            previous = before[at]
            if previous >= 0 and (rank := rank_of(symbols[previous] << 32 | symbols[at])) is not None:
                heappush(queue, rank << 32 | previous)
        return [s for s in symbols if s >= 0]

    def _encode_plain(self, text: str) -> bytes:
        remembered, pieces = self.remembered, PIECES.findall(text)
        for piece in set(pieces).difference(remembered):
            ids = self.merge(piece.encode("utf-8", "replace"))
            remembered[piece] = pack(f"<{len(ids)}I", *ids)
        packed = b"".join(map(remembered.__getitem__, pieces))
        if len(remembered) > REMEMBERED_PIECES:
            remembered.clear()
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        text, start, parts = text or "", 0, []
        for added in self.added_pattern.finditer(text):
            parts += [self._encode_plain(text[start : added.start()]), self.added[added[0]].to_bytes(4, "little")]
            start = added.end()
        return b"".join([*parts, self._encode_plain(text[start:] if start else text)])

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> BytePairTokenizer:
    """The tokenizer of a definition, built once in each worker."""
    return BytePairTokenizer(definition)


def read_definition(path: str) -> str:
    """Text of a tokenizer file, which the caller's machine reads and the tasks receive."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_text(text: Column, definition: str) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = tokenizer(definition)
        return pa.array([own.encode(x.as_py()) for x in texts], pa.binary())

    return encode(text)


def decode_ids(ids: Column, definition: str) -> Column:
    """Text of packed token ids."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        own = tokenizer(definition)
        return pa.array([own.decode(x.as_py()) for x in packed], pa.string())

    return decode(ids)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` to documents with a ``text``.

    ``token_ids`` is packed as in :func:`encode_text`, and ``decoded`` is the
    text that they stand for. Null and empty texts have no ids and decode to
    an empty text. Input columns of these names are replaced; all others, and
    all rows, stay.
    """

    @F.arrow_udf("struct<token_ids:binary,decoded:string>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        own = tokenizer(definition)
        ids = [own.encode(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], ["token_ids", "decoded"])

    encoded = documents.withColumn("token_ids", encode_and_decode(F.col("text")))
    return encoded.withColumns({
        "n_tokens": (F.octet_length("token_ids.token_ids") / 4).cast("long"),
        "decoded": F.col("token_ids.decoded"),
        "token_ids": F.col("token_ids.token_ids"),
    })
