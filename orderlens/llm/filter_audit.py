"""Interaction of text filters: what each removes, alone and after the others.

Five filters judge every document, and the report tells for every order of
them what each step removes, so that redundant and harmful filters show.

Four filters need only the text itself. The fifth finds texts that a
document with a smaller id has too. Texts are inserted in radix tries, whose ends hold
the smallest id: first in one for each stretch of a task's own texts, which
settles most copies before anything is shuffled, then in one for each range of
texts. The ranges are bounded by text beginnings, as long as it takes to tell
neighbours apart, so that they hold about as much text each.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import small_batches

#: Filters by letter; a document's failures are a mask with bit 0 for the first.
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = "ABCDE"
FILTERS = (SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY)
COPY_BIT = 1 << FILTERS.index(COPY)

#: Limits: words of a short text, percent of distinct words, percent of capital letters, and signs that no text may hold.
FEWEST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
BARRED_SIGNS = b"#$%&*|"
CAPITAL_LETTERS = bytes(range(ord("A"), ord("Z") + 1))

#: Bytes of text in one trie, and characters of a text's beginning that place it in a range.
TRIE_BYTES = 32 << 20
BEGINNING = 512
#: Texts drawn for each range to find the bounds.
DRAWN_PER_RANGE = 50
NO_ID = (1 << 63) - 1

JUDGED = "doc_id long, part string, failures int, text binary, text_range int"
_ARROW_JUDGED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failures", pa.int32()), ("text", pa.binary()), ("text_range", pa.int32())])
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


class TrieNode:
    """Bytes that lead here from the node above, the nodes below by first byte, and the smallest id of the text that ends here."""

    __slots__ = ("below", "edge", "least")

    def __init__(self, edge: bytes, below: dict[int, TrieNode]):
        self.edge, self.below, self.least = edge, below, NO_ID


def shared_length(a: bytes, b: bytes) -> int:
    """Number of bytes with which both begin."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: TrieNode, text: bytes, text_id: int) -> TrieNode:
    """Node at which a text ends, with its smallest id so far."""
    node, at = root, 0
    while at < len(text):
        following = node.below.get(text[at])
        if following is None:
            following = node.below[text[at]] = TrieNode(text[at:], {})
        elif not text.startswith(following.edge, at):  # the text leaves this edge or ends on it
            edge = following.edge
            same = shared_length(edge, text[at : at + len(edge)])
            following.edge = edge[same:]
            following = node.below[text[at]] = TrieNode(edge[:same], {edge[same]: following})
        node, at = following, at + len(following.edge)
    node.least = min(node.least, text_id)
    return node


def text_failures(text: bytes, characters: int) -> int:
    """Mask of the filters that a text fails by itself; words are what white space parts."""
    words = text.split()
    failed = (
        len(words) < FEWEST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITAL_LETTERS))) > MOST_CAPITALS * characters,
        len(text.translate(None, BARRED_SIGNS)) < len(text),
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def place_of(text: bytes) -> bytes:
    """What orders texts in ranges: the beginning, then a digest, so that any number of texts can share a beginning."""
    return text[:BEGINNING] + blake2b(text, digest_size=8).digest()


def range_bounds(documents: DataFrame, ranges: int, rows: int) -> list[bytes]:
    """Beginnings that divide the distinct texts in so many ranges, judged by a bounded draw."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            yield pa.RecordBatch.from_arrays([pa.array([place_of(x.as_py()) for x in texts], pa.binary())], names=["place"])

    share = min(1.0, ranges * DRAWN_PER_RANGE / max(1, rows))
    drawn = documents.select("text").sample(share, seed=1).mapInArrow(places, "place binary").distinct().toArrow()
    ordered = sorted(drawn.column("place").to_pylist())
    shortest = [after[: shared_length(before, after) + 1] for before, after in pairwise(ordered)]
    return sorted({shortest[len(shortest) * i // ranges] for i in range(1, ranges)}) if shortest else []


def judge_texts(batches: Iterator[pa.RecordBatch], bounds: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Failures of texts as :data:`JUDGED`; the text goes along only where a copy of it may still have a smaller id."""
    for large in batches:
        for batch in small_batches(iter([large]), "text", TRIE_BYTES):
            column = pc.fill_null(batch.column("text"), "")
            texts, lengths = column.cast(pa.binary()).to_pylist(), pc.utf8_length(column).to_pylist()
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_pylist()
            root = TrieNode(b"", {})
            ends = [insert(root, text, i) for text, i in zip(texts, ids, strict=True)]
            failures, open_texts, ranges = [], [], []
            for at, (text, length, i, end) in enumerate(zip(texts, lengths, ids, ends, strict=True)):
                copy = end.least < i
                failures.append(text_failures(text, length) | COPY_BIT * copy)
                open_texts.append(None if copy else text)
                ranges.append(at if copy else bisect_right(bounds, place_of(text)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"), pa.array(failures, pa.int32()), pa.array(open_texts, pa.binary()), pa.array(ranges, pa.int32()),
            ], schema=_ARROW_JUDGED)


def settle_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``part`` and ``failures`` of the documents of one range, now with all copies."""
    root, waiting = TrieNode(b"", {}), []
    for batch in batches:
        ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_pylist()
        ends = [insert(root, text.as_py(), i) if text.is_valid else None for text, i in zip(batch.column("text"), ids, strict=True)]
        waiting.append((batch.select(["doc_id", "part", "failures"]), ids, ends))
    for batch, ids, ends in waiting:
        copies = [COPY_BIT if end is not None and end.least < i else 0 for i, end in zip(ids, ends, strict=True)]
        failures = pc.bit_wise_or(batch.column("failures"), pa.array(copies, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), failures], names=["doc_id", "part", "failures"])


def filter_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the mask of ``failures`` of every document.

    ``documents`` has ``doc_id`` (long), ``text`` and ``part``; other columns
    are ignored. A null text is an empty one. Rows of the same id are no
    copies of each other, and a row without an id is a copy of any with one.
    """
    size = documents.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    ranges = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size["bytes"] // TRIE_BYTES))
    bounds = range_bounds(documents, ranges, size["rows"])
    judged = documents.select("doc_id", "text", "part").mapInArrow(lambda batches: judge_texts(batches, bounds), JUDGED)
    return judged.repartitionById(ranges, "text_range").mapInArrow(settle_copies, "doc_id long, part string, failures int")


def interaction_rows(cells: pa.Table) -> pa.Table:
    """Report of one part from its documents counted by mask and labels."""
    masks = np.arange(1 << len(FILTERS))
    counts, good, toxic = np.zeros((3, len(masks)), dtype=np.int64)
    for target, column in ((counts, "documents"), (good, "good"), (toxic, "toxic")):
        target[cells.column("failures").to_numpy()] = cells.column(column).to_numpy()
    orders = list(permutations(range(len(FILTERS))))
    failed = np.array([int(m).bit_count() for m in masks])
    rows = []
    for order in orders:
        before = 0
        for step, place in enumerate(order, start=1):
            bit = 1 << place
            fails, earlier = masks & bit > 0, masks & before > 0
            here = fails & ~earlier
            # A document counts for each of its failed filters in an equal share of all orders.
            shares = counts[fails] * (len(orders) // failed[fails])
            rows.append((
                "".join(FILTERS[i] for i in order), step, counts[~fails & ~earlier].sum(), counts[here].sum(), counts[fails & earlier].sum(),
                counts[bit], good[here].sum(), toxic[here].sum(), shares.sum(),
            ))
            before |= bit
    part = cells.column("part")[0].as_py()
    names = [field.split()[0] for field in REPORT.split(", ")]
    return pa.table([pa.array([part] * len(rows), pa.string()), *[pa.array(column) for column in zip(*rows, strict=True)]], names=names).cast(
        pa.schema([(n, pa.string() if n in ("part", "filter_order") else pa.int32() if n == "step" else pa.int64()) for n in names])
    )


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of the filters, for every part of the documents.

    ``documents`` is as in :func:`filter_failures`; a null ``part`` is an
    empty one. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of
    repeated ids the largest values count, and documents without a label have
    neither. Returns ``part``, ``filter_order`` and ``step``, and how many documents of the
    part are ``kept`` after it, ``removed`` by it, fail its filter but are
    gone already (``redundant``), fail no other filter (``unique_fails``),
    and are removed though good (``good_lost``) or rightly as toxic
    (``toxic_lost``). ``shapley`` sums what the filter removes over all
    orders. An empty table has no report.
    """
    judged = filter_failures(documents.withColumn("part", F.coalesce("part", F.lit(""))))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = judged.join(known, "doc_id", "left").groupBy("part", "failures").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    return counted.groupBy("part").applyInArrow(interaction_rows, REPORT)


#: The report over ``documents``, with ``lang`` as the part, and ``labels``.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS least_id
    FROM documents
), judged AS (
    SELECT part, quality, toxic,
           (len(words) < 100)::int
           + 2 * (100 * len(list_distinct(words)) < 80 * len(words))::int
           + 4 * (100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text))::int
           + 8 * regexp_matches(text, '[#$%&*|]')::int
           + 16 * (doc_id > least_id)::int AS failures
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step, 1 << (ascii(filter_order[step]) - 65) AS own,
           coalesce(list_sum([1 << (ascii(x) - 65) FOR x IN string_split(filter_order[:step - 1], '') IF x <> '']), 0)::int AS earlier
    FROM orders, range(1, 6) AS numbers(step)
), counted AS (
    SELECT part, failures, count(*) AS n, count_if(quality = 1) AS good, count_if(toxic = 1) AS toxic FROM judged GROUP BY ALL
), removals AS (
    SELECT part, filter_order, step::int AS step, own,
           coalesce(sum(n) FILTER (failures & (own | earlier) = 0), 0)::bigint AS kept,
           coalesce(sum(n) FILTER (failures & own > 0 AND failures & earlier = 0), 0)::bigint AS removed,
           coalesce(sum(n) FILTER (failures & own > 0 AND failures & earlier > 0), 0)::bigint AS redundant,
           coalesce(sum(n) FILTER (failures = own), 0)::bigint AS unique_fails,
           coalesce(sum(good) FILTER (failures & own > 0 AND failures & earlier = 0), 0)::bigint AS good_lost,
           coalesce(sum(toxic) FILTER (failures & own > 0 AND failures & earlier = 0), 0)::bigint AS toxic_lost
    FROM counted, steps GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::bigint AS shapley FROM removals
"""
