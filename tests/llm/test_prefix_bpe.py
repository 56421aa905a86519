"""Prefix encoding against the tiktoken library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import prefix_bpe, queries
from orderlens.llm.bpe import PIECES

LETTERS = st.text(st.sampled_from("aaabeinrst 's \n\té中\U0001f60012.,-_"), max_size=40)


@cache
def tokenizers():
    own = prefix_bpe.prefix_tokenizer(prefix_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS)))
    return own, tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=own.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(LETTERS | st.text(st.characters(exclude_categories=["Cs"]), max_size=30))
def test_ids_equal_the_library(text):
    own, library = tokenizers()
    ids = np.frombuffer(own.encode([text])[0], dtype=np.int32)
    assert ids.tolist() == library.encode_ordinary(text)
    assert own.decode(ids).decode() == text


@settings(max_examples=200, deadline=None)
@given(LETTERS, st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9), LETTERS), max_size=4), LETTERS)
def test_edited_texts_equal_new_ones(text, edits, more):
    own, library = tokenizers()
    encoded = prefix_bpe.EncodedText(own, text)
    for start, length, new in edits:
        start = min(start, len(encoded.text))
        encoded.replace(start, min(start + length, len(encoded.text)), new)
        assert encoded.ids() == library.encode_ordinary(encoded.text)
    encoded.append(more)
    assert encoded.ids() == library.encode_ordinary(encoded.text)


def test_small_edits_of_long_texts_encode_little():
    own, _ = tokenizers()
    encoded = prefix_bpe.EncodedText(own, "several words, again " * 2000)
    assert encoded.replace(20_000, 20_003, "new") < 40
    assert encoded.append("s") < 5
    endless = prefix_bpe.EncodedText(own, "ab" * 5000)
    assert endless.append("c") == 1


def test_every_beginning_of_a_piece_is_encoded():
    own, library = tokenizers()
    piece = "incomprehensibilities"
    table = own.last_tokens(piece.encode())
    assert [int(x) for x in table[1:]] == [library.encode_ordinary(piece[:i])[-1] for i in range(1, len(piece) + 1)]


def test_documents_keep_rows_and_columns(spark):
    own, library = tokenizers()
    texts = [None, "", " ", "x" * 30_000, "twice", "twice", "naïve\r\n"]
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    definition = prefix_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS))
    rows = prefix_bpe.encode_documents(table, definition).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]
    assert [r.n_tokens for r in rows] == [len(r.token_ids) for r in rows]
    assert prefix_bpe.encode_documents(table.limit(0), definition).collect() == []


def test_query_digests_ids_and_bytes(spark, small_dir):
    _, library = tokenizers()
    texts = dict(zip(*pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"]).to_pydict().values(), strict=True))
    rows = queries.multilingual_token_digests(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
