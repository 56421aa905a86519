"""Byte-level BPE encoding that can be extended and edited.

Every beginning of a piece of text has an encoding of its own, and its last token is
the only one that can stand there: the token's bytes end the beginning, and no merge
would ever cross from the token before it. A table of these last tokens holds
the encodings of all beginnings at once. More bytes only add to the
table, and an edit leaves it valid up to the place of the edit.

The vocabulary is a rank file: on each line a token in base64 and its rank,
which is its id and also its priority among merges.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bpe import PIECES, REMEMBERED_PIECES
from orderlens.llm.words import small_batches

NEVER = 1 << 40

#: Symbols at one edge of a token while it is merged from bytes, each with the rank of the merge that ends it.
Edge = list[tuple[bytes, int]]


class PrefixTokenizer:
    """Encoder and decoder for one vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.strings = [b""] * (max(ranks.values(), default=-1) + 1)
        self.endings: dict[bytes, int] = {}
        for token, rank in ranks.items():
            self.strings[rank] = token
            for i in range(1, len(token)):
                self.endings.setdefault(token[i:], -1)
        self.endings |= ranks
        self.edges: dict[int, tuple[Edge, Edge] | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.remembered: dict[str, bytes] = {}

    def token_edges(self, token: int) -> tuple[Edge, Edge] | None:
        """Left and right edge of a token over time; None if merges never lead to it."""
        if token not in self.edges:
            parts = [bytes([b]) for b in self.strings[token]]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
                if rank == NEVER:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = [(self.strings[token], NEVER)]
            self.edges[token] = (left + whole, right + whole) if len(parts) == 1 else None
        return self.edges[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together; ``before`` is -1 at the start."""
        own = self.token_edges(token)
        if own is None or before < 0:
            return own is not None
        left, right = own[0], self.token_edges(before)[1]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = right[i], left[j]
            rank = self.ranks.get(x + y, NEVER)
            if rank < x_ends and rank <= y_ends and rank != NEVER:  # of equal merges, the leftmost comes first
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def last_tokens(self, piece: bytes, known: array | None = None) -> array:
        """Last token of each beginning of a piece, from the empty one (-1) on.

        ``known`` is the table of a beginning of the piece, which is continued.
        """
        last, apart = array("i", known or [-1]), self.apart
        for end in range(len(last), len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = self.endings.get(piece[start:end])
                if token is None:
                    raise ValueError(f"the vocabulary has no token for the byte {piece[end - 1]}")
                if token < 0:
                    continue
                pair = last[start], token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.may_follow(*pair)
                if fits:
                    last.append(token)
                    break
        return last

    def piece_ids(self, piece: bytes, last: array | None = None) -> array:
        """Ids of one piece, read from its table backwards; a piece that is itself a token has that id."""
        if piece in self.ranks:
            return array("i", [self.ranks[piece]])
        last, ids, end = last or self.last_tokens(piece), array("i"), len(piece)
        while end:
            ids.append(last[end])
            end -= len(self.strings[last[end]])
        ids.reverse()
        return ids

    def remember(self, pieces: set[str]) -> None:
        """Encode pieces that are not known yet; in sorted order each goes on from the table of the one before."""
        previous, last = b"", array("i", [-1])
        for piece, own in sorted((p.encode("utf-8", "replace"), p) for p in pieces.difference(self.remembered)):
            if piece not in self.ranks:
                last = self.last_tokens(piece, last[: len(commonprefix([previous, piece])) + 1])
                previous = piece
            self.remembered[own] = self.piece_ids(piece, last).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as 32-bit integers; none for a null or empty text."""
        split = [PIECES.findall(text or "") for text in texts]
        if len(self.remembered) > REMEMBERED_PIECES:
            self.remembered.clear()
            self.apart.clear()
        self.remember(set().union(*split))
        return [b"".join(map(self.remembered.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that ids stand for."""
        return b"".join(map(self.strings.__getitem__, ids.tolist()))


class EncodedText:
    """A text that stays encoded while it is extended and edited."""

    #: Characters beyond a piece's end that can decide where it ends.
    LOOKAHEAD = 2

    def __init__(self, tokenizer: PrefixTokenizer, text: str = ""):
        self.tokenizer = tokenizer
        self.text = ""
        self.pieces: list[tuple[int, int, array]] = []  # start, end and table of each piece
        self.replace(0, 0, text)

    def append(self, more: str) -> int:
        """Add text at the end; see :meth:`replace`."""
        return self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in the place of the characters from ``start`` to ``end``.

        Only pieces near the edit are encoded again, and of these only what follows the
        bytes they had before. Returns the number of bytes that were encoded.
        """
        old, shift = self.text, len(new) - (end - start)
        self.text = old[:start] + new + old[end:]
        kept = next((i for i, piece in enumerate(self.pieces) if piece[1] + self.LOOKAHEAD > start), len(self.pieces))
        at = self.pieces[kept][0] if kept < len(self.pieces) else len(old) if self.pieces else 0
        before, after = self.pieces[:kept], self.pieces[kept:]
        by_start, encoded = {piece[0]: i for i, piece in enumerate(after)}, 0
        while at < len(self.text):
            if at >= start + len(new) and (same := by_start.get(at - shift)) is not None:
                before += [(a + shift, b + shift, last) for a, b, last in after[same:]]
                break
            stop = PIECES.match(self.text, at).end()
            piece, known = self.text[at:stop].encode(), None
            if at <= start and (same := by_start.get(at)) is not None:
                first, final, last = after[same]
                known = last[: len(commonprefix([piece, old[first:final].encode()])) + 1]
            encoded += len(piece) + 1 - len(known or [-1])
            before.append((at, stop, self.tokenizer.last_tokens(piece, known)))
            at = stop
        self.pieces = before
        return encoded

    def ids(self) -> list[int]:
        """Ids of the whole text."""
        return [i for a, b, last in self.pieces for i in self.tokenizer.piece_ids(self.text[a:b].encode(), last)]


def read_ranks(path: str) -> str:
    """Text of a rank file, which the caller's machine reads and the tasks receive."""
    with open(path, encoding="ascii") as file:
        return file.read()


@lru_cache(maxsize=2)
def prefix_tokenizer(definition: str) -> PrefixTokenizer:
    """The tokenizer of a rank file's text, built once in each worker."""
    return PrefixTokenizer({b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())})


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` to documents with a ``text``.

    ``token_ids`` is an array of ints and ``decoded`` the bytes that they stand
    for. Null and empty texts have no ids. Input columns of these names are
    replaced; all others, and all rows, repeated ones too, stay.
    """

    @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        own = prefix_tokenizer(definition)
        batches = small_batches(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
        ids = [np.frombuffer(x, dtype=np.int32) for batch in batches for x in own.encode(batch.column("text").to_pylist())]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, pa.array(map(own.decode, ids), pa.binary())], ["token_ids", "decoded"])

    encoded = documents.withColumn("token_ids", encode_and_decode(F.col("text")))
    return encoded.withColumns({
        "n_tokens": F.size("token_ids.token_ids").cast("long"), "decoded": F.col("token_ids.decoded"), "token_ids": F.col("token_ids.token_ids"),
    })
