"""Near-duplicate documents by ProbMinHash.

A document is its distinct runs of five words. Runs of longer words say more about a
text and weigh up to a quarter more; a run weighs the same in every document.
ProbMinHash (Ertl) lets every run arrive at random times, the sooner the more it
weighs, and keeps the first arrival in each of a few hundred registers; it stops as
soon as no further arrival can be first. Documents that agree in a band of registers
are candidates, and candidates that hang together form a family.

A family's runs then meet in one task, which compares them exactly and lets out
only links that join two classes, so what it returns grows with the family and not
with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.words import Words, find_words, mix, shingle_hashes, small_batches, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 6 registers. With weights from 1 to 1.25, documents that share 0.8 of their runs agree in a
#: register with a chance of 0.76 at least, and so in a band in 99.9 % of cases.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Bytes of words from which on a run has the greatest weight.
HEAVY_BYTES = 40
#: Runs that one task compares at a time; families with more are compared in parts.
GROUP_SHINGLES = 2_000_000
#: Documents that all parts of a family share, so that what belongs together is joined across parts.
SHARED_DOCUMENTS = 8
#: Largest number of documents in families whose ids are broadcast, 16 bytes each.
BROADCAST_ROWS = 2_000_000


def shingle_weights(words: Words) -> np.ndarray:
    """Weight of each run of words, in the order of :func:`shingle_hashes`."""
    total = np.append(0, np.cumsum(words.ends - words.starts))
    counts = np.diff(words.bounds)
    texts = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(max(0, len(texts) - SHINGLE_WORDS + 1))
    first = first[texts[first] == texts[first + SHINGLE_WORDS - 1]]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    size = np.append(total[first + SHINGLE_WORDS] - total[first], total[words.bounds[short + 1]] - total[words.bounds[short]])
    return 1 + 0.25 * np.minimum(size / HEAVY_BYTES, 1)


def distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of each distinct run of words in texts."""
    words = find_words(*text_bytes(column))
    hashes, rows = shingle_hashes(words, SHINGLE_WORDS)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)])
    return rows[first], hashes[first], shingle_weights(words)[order][first]


def prob_minhash(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures of ``n`` sets: the element that arrives first in each register.

    Every element's arrivals are a Poisson process of its weight, drawn from the element alone. An element is done
    once it arrives later than its set's last register has been reached.
    """
    earliest, winners = np.full(n * registers, np.inf), np.zeros(n * registers, dtype=np.uint64)
    latest, state, time = np.full(n, np.inf), elements, np.zeros(len(elements))
    while len(rows):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weights
        going = time < latest[rows]
        rows, elements, weights, state, time = (x[going] for x in (rows, elements, weights, state, time))
        places = rows * registers + (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, places, time)
        won = earliest[places] == time
        winners[places[won]] = elements[won]
        latest = earliest.reshape(n, registers).max(axis=1)
    return winners.reshape(n, registers)


def first_of_each_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a ``key`` that the task has not met yet, in small batches."""
    met: set[int] = set()
    for batch in small_batches(batches, "text", 1 << 20):
        new = []
        for at, key in enumerate(batch.column("key").to_pylist()):
            if key not in met:
                met.add(key)
                new.append(at)
        if new:
            yield batch.take(pa.array(new))


def sign_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key``, ``bands`` and number of distinct ``runs`` of texts that have words."""
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in first_of_each_key(batches):
        rows, elements, weights = distinct_shingles(batch.column("text"))
        present, rows, runs = np.unique(rows, return_inverse=True, return_counts=True)
        signatures = mix(prob_minhash(rows, elements, weights, len(present)))
        bands = mix((signatures.reshape(-1, BANDS, ROWS) * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([
            batch.column("key").take(pa.array(present)),
            pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.reshape(-1).view(np.int64))),
            pa.array(runs, pa.int64()),
        ], names=["key", "bands", "runs"])


def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` and the distinct ``shingles`` of texts."""
    for batch in first_of_each_key(batches):
        rows, elements, _ = distinct_shingles(batch.column("text"))
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, pa.array(elements.view(np.int64)))], names=["key", "shingles"])


def joining_links(group: pa.Table) -> pa.Table:
    """Links ``a``, ``b`` between similar documents of a group that join two components, at most one less than there are documents.

    A few documents are compared with all others first, which joins most of a
    family. Two documents of the largest component need no comparison, so only those
    outside it follow.
    """
    keys, shingles = group.column("key").to_numpy(), group.column("shingles").combine_chunks()
    offsets = np.asarray(shingles.offsets).astype(np.int64) - shingles.offsets[0].as_py()
    sizes, owners = np.diff(offsets), np.repeat(np.arange(len(keys)), np.diff(offsets))
    _, numbers, counts = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    having = owners[np.argsort(numbers, kind="stable")]  # documents that have each run, run after run
    starts = np.cumsum(counts) - counts
    _, component = np.unique(group.column("component").to_numpy(), return_inverse=True)
    links = []

    def compare(at: int) -> None:
        own = numbers[offsets[at] : offsets[at + 1]]
        ends = np.cumsum(counts[own])
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[own] - ends + counts[own], counts[own])
        common = np.bincount(having[places], minlength=len(keys))
        near = np.flatnonzero((common >= SIMILARITY * (sizes + sizes[at] - common)) & (common > 0) & (component != component[at]))
        joined, first = np.unique(component[near], return_index=True)
        links.extend((keys[at], keys[i]) for i in near[first])
        component[np.isin(component, joined)] = component[at]

    for at in range(min(SHARED_DOCUMENTS, len(keys))):
        compare(at)
    main = int(np.argmax(np.bincount(component)))
    member = int(np.flatnonzero(component == main)[0])
    for at in range(len(keys)):
        if component[at] != component[member]:
            compare(at)
    return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])


def candidate_families(signed: DataFrame) -> DataFrame:
    """``key`` and ``family`` of documents that agree in a band with others, directly or through others."""
    banded = signed.select("key", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("key").alias("a"), F.max("key").alias("last")).where(F.col("a") != F.col("last"))
    links = banded.join(firsts, "band").select("a", F.col("key").alias("b"))
    return connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("family"))


def split_families(families: DataFrame, signed: DataFrame, group: int) -> DataFrame:
    """Families with their ``parts`` of about ``group`` runs, and a ``part`` for every document; shared documents are in each."""
    sized = families.join(signed.select("key", "runs"), "key")
    totals = sized.groupBy("family").agg(F.ceil(F.sum("runs") / group).alias("parts"), F.ceil(F.count(F.lit(1)) / SHARED_DOCUMENTS).alias("share"))
    is_shared = F.pmod(F.xxhash64("key", F.lit("shared")), "share") == 0
    own_part = F.pmod(F.xxhash64("key", F.lit("part")), "parts")
    every_part = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    return sized.join(totals, "family").select(
        "key", "family", "parts", own_part.alias("own_part"), F.explode(F.when(is_shared, every_part).otherwise(F.array(own_part))).alias("part")
    )


def left_over(placed: DataFrame, links: DataFrame, shingles: DataFrame, group: int) -> DataFrame:
    """Groups of families in several parts that still have to be compared.

    Documents outside a family's largest component are set against all its parts,
    in slices of about ``group`` runs.
    """
    component = connected_components(links).withColumnRenamed("node", "key")
    known = placed.where((F.col("parts") > 1) & (F.col("part") == F.col("own_part"))).join(component, "key", "left")
    known = known.join(shingles.select("key", F.size("shingles").alias("runs")), "key").withColumn("component", F.coalesce("component", "key"))
    sizes = known.groupBy("family", "component").agg(F.sum("runs").alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
    judged = known.join(main.where("outside > 0"), "family").withColumn("slices", F.ceil(F.col("outside") / group))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    slice_of = F.pmod(F.xxhash64("key", F.lit("slice")), "slices")
    strays = judged.where(F.col("component") != F.col("main")).select("key", "component", "family", numbers("parts").alias("part"), slice_of.alias("slice"))
    others = judged.select("key", "component", "family", "part", numbers("slices").alias("slice"))
    return strays.unionByName(others).distinct()


def near_duplicate_classes(documents: DataFrame, group: int = GROUP_SHINGLES) -> DataFrame:
    """Class of every document: ``doc_id``, ``class_id`` and ``class_size``.

    ``documents`` has ``doc_id`` and ``text``. Two documents are linked when
    they share at least 0.8 of the distinct runs of five words that either has,
    and linked documents share a class, named by its smallest id. Equal
    texts share a class whatever they hold, a null text being an empty one.
    Texts of fewer than five words count as one run. Each row has its result.

    Signatures are made where the documents lie, and equal texts take part
    once. ``group`` bounds the runs that one task compares: larger families are
    compared in parts, and then what is outside their largest class with every part.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).select(F.xxhash64("text").alias("key"), "text")
    signed = texts.mapInArrow(sign_texts, "key long, bands array<long>, runs long").dropDuplicates(["key"]).checkpoint()
    placed = split_families(candidate_families(signed), signed, group).checkpoint()
    wanted = placed.select("key").distinct()
    wanted = F.broadcast(wanted) if placed.count() <= BROADCAST_ROWS else wanted
    shingles = texts.join(wanted, "key", "left_semi").mapInArrow(list_shingles, "key long, shingles array<long>").dropDuplicates(["key"])
    several = not placed.where("parts > 1").isEmpty()
    shingles = shingles.checkpoint() if several else shingles
    grouped = placed.join(shingles, "key").withColumn("component", F.col("key")).groupBy("family", "part")
    links = grouped.applyInArrow(joining_links, "a long, b long").checkpoint()
    if several:
        rest = left_over(placed, links, shingles, group).join(shingles, "key")
        links = links.unionByName(rest.groupBy("family", "part", "slice").applyInArrow(joining_links, "a long, b long")).checkpoint()
    component = connected_components(links)
    keyed = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    classed = keyed.join(component, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    named = classed.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(named, "component").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each class; of exactly repeated rows, one stays."""
    kept = near_duplicate_classes(documents.select("doc_id", "text")).select("class_id").distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["class_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
