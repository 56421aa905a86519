"""Exact top-k search by integer inner product over all vectors.

Vectors are read as sparse rows: each component is a term with a weight. A
block of candidates becomes postings, one list of places and weights a term.
A query adds its weighted postings, term after term, into one dense array of
scores, from which the best are selected; the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that one task compares at a time.
CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024

MATCHES = "query_id long, vec_id long, score long"


def whole_steps(vector: Column, steps: int) -> Column:
    """Components as floor(``steps`` * x); null for a vector that is null or holds a null or non-finite x."""
    x = F.transform(vector, lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v * steps).cast("long")))


def postings(vectors: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term the places that have it, all of them if most do, and their weights."""
    terms = max((len(v) for v in vectors), default=0)
    table = np.zeros((terms, len(vectors)), dtype=np.int64)
    for i, vector in enumerate(vectors):
        table[: len(vector), i] = vector
    lists: list[tuple[np.ndarray | slice, np.ndarray]] = []
    for weights in table:
        places = np.flatnonzero(weights)
        dense = 2 * len(places) > len(weights)
        lists.append((slice(None), weights) if dense else (places, weights[places]))
    return lists


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first places count."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _vectors(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    column = table.column("vector").combine_chunks()
    values, offsets = column.flatten().to_numpy(zero_copy_only=False), np.asarray(column.offsets)
    vectors = np.split(values, (offsets - offsets[0])[1:-1]) if len(column) else []
    return table.column("id").to_numpy(), vectors


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of a block of candidates for each query of a block."""
    query_ids, wanted = _vectors(queries)
    ids, vectors = _vectors(candidates.sort_by("id"))
    lists, found = postings(vectors), []
    for query_id, query in zip(query_ids, wanted, strict=True):
        scores = np.zeros(len(ids), dtype=np.int64)
        for term in np.flatnonzero(query[: len(lists)]):
            places, weights = lists[term]
            scores[places] += query[term] * weights
        best = best_places(scores, k + np.count_nonzero(ids == query_id))
        best = best[ids[best] != query_id]
        found.append((np.full(len(best), query_id), ids[best], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def search(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables have ``id`` (long) and ``vector`` (array of longs); rows with
    a null in either take no part, and other columns are ignored. Missing
    components of a shorter vector count as 0. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores rank by ``vec_id``, and rows
    that share the query's id are no candidates for it. A query without other
    rows has no result. A repeated query id is answered once.
    """
    blocks = {}
    for name, rows, size in (("q", queries, QUERIES_PER_BLOCK), ("c", candidates, CANDIDATES_PER_BLOCK)):
        sound = rows.select(F.col("id").cast("long"), "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        if name == "q":
            sound = sound.dropDuplicates(["id"])
        n = max(1, -(-sound.count() // size))
        blocks[name] = sound.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), F.sequence(F.lit(0), F.lit(n - 1))
    (asked, query_blocks), (offered, candidate_blocks) = blocks["q"], blocks["c"]
    matches = (
        asked.withColumn("c", F.explode(candidate_blocks)).groupBy("q", "c")
        .cogroup(offered.withColumn("q", F.explode(query_blocks)).groupBy("q", "c"))
        .applyInArrow(lambda left, right: search_block(left, right, k), MATCHES)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
