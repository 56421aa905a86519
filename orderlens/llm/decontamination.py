"""Benchmark decontamination by greedy string tiling.

A document shares seeds, short runs of words, with the benchmark items that
it may have leaked. For each such item the longest common runs are marked
again and again, without overlap, until none of the least length is left.
Marked runs may stand in any order, so a passage that was rearranged is
covered as well as one copied straight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import find_words, small_batches, text_bytes

#: Words in a seed, and the fewest in a marked run.
SEED_WORDS = 5
#: Share of an item's words that marks a leak.
COVERAGE = 0.6
#: Words of benchmark text that a task holds at a time; a larger benchmark takes several passes.
WORDS_PER_PASS = 250_000

LEAKS = "doc_id long, item_id long, coverage double, tiles array<struct<start:bigint,words:int>>"
_ARROW_LEAKS = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int32())]))),
])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` word hashes."""
    factor = 0x9E3779B97F4A7C15
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size if len(total) else 0):
        total = total * np.uint64(factor) + words[i : i + len(total)]
    return total


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes.

    Returns (place in item, place in text, words) of each marked run. In each
    turn all common runs are found from equal seeds of ``least`` words, and
    the longest ones that are still free are marked, earliest first.
    """
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []
    places = defaultdict(list)
    for i, h in enumerate(run_hashes(item, least).tolist()):
        places[h].append(i)
    hashes = run_hashes(text, least)
    shared = np.flatnonzero(np.isin(hashes, np.fromiter(places, np.uint64, len(places))))
    seeds = [(i, j) for j, h in zip(shared.tolist(), hashes[shared].tolist(), strict=True) for i in places[h]]
    while True:
        longest, found, ends = least, [], {}
        seeds = [(i, j) for i, j in seeds if free_item[i : i + least].all() and free_text[j : j + least].all()]
        for i, j in seeds:
            if ends.get(i - j, -1) > i:  # inside a run that is already measured
                continue
            n = 0
            while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]:
                n += 1
            ends[i - j] = i + n
            if n > longest:
                longest, found = n, []
            if n == longest:
                found.append((i, j))
        if not found:
            return tiles
        for i, j in found:
            if free_item[i : i + longest].all() and free_text[j : j + longest].all():
                free_item[i : i + longest] = free_text[j : j + longest] = False
                tiles.append((i, j, longest))


def leaks_in(
    batches: Iterator[pa.RecordBatch], items: list[tuple[int, np.ndarray]], seed_words: int, coverage: float
) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`LEAKS` for the documents of Arrow batches; items are ids with their word hashes."""
    items_with = defaultdict(set)
    for number, (_, words) in enumerate(items):
        for seed in run_hashes(words, seed_words).tolist():
            items_with[seed].add(number)
    seeds = np.sort(np.fromiter(items_with, np.uint64, len(items_with)))
    for batch in small_batches(batches, "text") if len(seeds) else ():
        words, rows = find_words(*text_bytes(batch.column("text"))), []
        owners = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
        runs = run_hashes(words.hashes, seed_words)
        near = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
        shared = np.flatnonzero((seeds[near] == runs) & (owners[: len(runs)] == owners[len(owners) - len(runs) :]))
        candidates = defaultdict(set)
        for row, seed in zip(owners[shared].tolist(), runs[shared].tolist(), strict=True):
            candidates[row] |= items_with[seed]
        for row, numbers in candidates.items():
            text = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            for item_id, item in map(items.__getitem__, sorted(numbers)):
                tiles = tile(item, text, seed_words)
                covered = sum(n for _, _, n in tiles) / len(item)
                if covered >= coverage:
                    spans = [{"start": j, "words": n} for _, j, n in sorted(tiles, key=lambda x: x[1])]
                    rows.append({"doc_id": batch.column("doc_id")[row].as_py(), "item_id": item_id, "coverage": covered, "tiles": spans})
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_LEAKS)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS, coverage: float = COVERAGE, words_per_pass: int = WORDS_PER_PASS
) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored. Coverage is the share of an
    item's words in runs of at least ``seed_words`` words that the document
    also has; tiles give each run's first word in the document and its length.
    Null texts, and items of fewer words than a seed, match nothing, since
    such short runs occur by chance. Repeated rows match each.

    Whole documents are read where they lie, with no shuffle. The benchmark
    reaches the tasks in passes of about ``words_per_pass`` words, however
    large it is, and each pass goes over all documents.
    """
    sized = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // (6 * words_per_pass)))
    found = None
    for number in range(passes):
        part = sized.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        words = find_words(*text_bytes(part.column("text").combine_chunks()))
        bounds = zip(part.column("item_id").to_pylist(), words.bounds, words.bounds[1:], strict=False)
        items = [(i, words.hashes[a:b]) for i, a, b in bounds]
        leaks = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches, items=items: leaks_in(batches, items, seed_words, coverage), LEAKS
        )
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that contain a benchmark item; documents with a null id stay."""
    leaked = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti")
