"""Substring deduplication, exact to the word, on content-defined chunks.

A passage is a run of 50 words or more that also stands in another document.
To find the documents that may share one, a gear hash rolls over the words of
each text, and the text is cut where the hash is lowest in its neighbourhood.
From every cut a chunk reaches to the first cut beyond a least length, so its
ends depend on the words around them alone, and an insertion changes only the
chunks that it touches. Cuts are so close that each passage holds a whole chunk
with equal ends in all its documents: chunks of equal digest miss no passage.
Only around such chunks are all windows of 50 words then compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import Words, find_words, mix, power_table, small_batches, text_bytes

#: Words of a passage that counts.
PASSAGE_WORDS = 50
#: Words that the gear hash remembers; each new one shifts the hash by its share of 64 bits.
GEAR_WORDS = 4
#: Of so many neighbouring hashes, one is always a cut.
CUT_REACH = 8
#: First and last word of a passage at which the first cut can lie that all its documents have.
FIRST_CUT, LAST_CUT = CUT_REACH - 1, 2 * CUT_REACH - 2
#: Least words of a chunk. From LAST_CUT on, the next cut beyond them still lies where all documents of a passage agree.
CHUNK_WORDS = PASSAGE_WORDS - GEAR_WORDS - 2 * (CUT_REACH - 1) - LAST_CUT
#: Odd factor between neighbouring words in the digest of a chunk.
SPAN_BASE = 0x9E3779B97F4A7C15

#: A run of words of a document: its digest and its first word. What differs from row to row stands together, which packs better.
RUNS = "key long, digest long, start int"
_ARROW_RUNS = pa.schema([("key", pa.int64()), ("digest", pa.int64()), ("start", pa.int32())])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, as long as so many follow."""
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        runs += hashes[i : i + n] * factor
    return mix(runs)


def slide(values: np.ndarray, width: int, pick: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest or largest, as ``pick`` tells, of the ``width`` values from each one on."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def whole_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text of every word, and whether the ``size`` words from it on are all of that text."""
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return texts, texts[: 1 - size] == texts[size - 1 :]


def gear_hashes(hashes: np.ndarray) -> np.ndarray:
    """Gear hash after each word that has GEAR_WORDS - 1 words before it: the last hash shifted, plus the new word's."""
    shift, n = 64 // GEAR_WORDS, len(hashes) - GEAR_WORDS + 1
    rolled = np.zeros(n, dtype=np.uint64)
    for i in range(GEAR_WORDS):
        rolled = (rolled << np.uint64(shift)) + hashes[i : i + n]
    return rolled


def span_digests(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digest of the words of each span, wherever it stands."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power_table(len(hashes), SPAN_BASE), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power_table(len(hashes), pow(SPAN_BASE, -1, 1 << 64))[starts])


def run_rows(keys: pa.Array, words: Words, texts: np.ndarray, at: np.ndarray, digests: np.ndarray) -> pa.RecordBatch:
    """Rows of :data:`RUNS` for runs that start at the words ``at``, with their digests."""
    owner = texts[at]
    return pa.RecordBatch.from_arrays([
        keys.take(pa.array(owner)), pa.array(digests.view(np.int64)), pa.array((at - words.bounds[owner]).astype(np.int32)),
    ], schema=_ARROW_RUNS)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content-defined chunks of texts with a ``key``; each window of PASSAGE_WORDS words holds a whole one."""
    for batch in small_batches(batches, "text", 1 << 20):
        words = find_words(*text_bytes(batch.column("text")))
        if len(words.hashes) < PASSAGE_WORDS:
            continue
        texts, whole = whole_windows(words, CUT_REACH + GEAR_WORDS - 1)
        rolled = gear_hashes(words.hashes)
        least = np.where(whole, slide(rolled, CUT_REACH, np.minimum), np.uint64(0))
        cuts = np.flatnonzero(slide(np.pad(least, CUT_REACH - 1), CUT_REACH, np.maximum) == rolled)
        following = np.searchsorted(cuts, cuts + CHUNK_WORDS)
        starts, ends = cuts[following < len(cuts)], cuts[following[following < len(cuts)]]
        inside = texts[starts] == texts[ends]
        starts, ends = starts[inside], ends[inside]
        yield run_rows(batch.column("key"), words, texts, starts, span_digests(words.hashes, starts, ends))


def passage_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of PASSAGE_WORDS words whose first agreed cut may be one of ``places``, where shared chunks start."""
    for batch in small_batches(batches, "text", 1 << 20):
        words = find_words(*text_bytes(batch.column("text")))
        texts, whole = whole_windows(words, PASSAGE_WORDS)
        places = batch.column("places")
        at = places.flatten().to_numpy() + np.repeat(words.bounds[:-1], places.value_lengths().to_numpy())
        near = np.zeros(len(texts) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(at - LAST_CUT, 0), 1)
        np.add.at(near, np.maximum(at - FIRST_CUT + 1, 0), -1)
        wanted = np.flatnonzero(whole & (np.cumsum(near)[: len(whole)] > 0))
        yield run_rows(batch.column("key"), words, texts, wanted, run_hashes(words.hashes, PASSAGE_WORDS)[wanted])


def document_key() -> Column:
    """Key of a document's id and text; rows equal in both are one document."""
    return F.xxhash64("doc_id", "text")


def in_several(runs: DataFrame) -> DataFrame:
    """Runs whose digest occurs in more than one document: ``key``, the smallest such key, ``first_key``, and ``start``."""
    equal = Window.partitionBy("digest")
    marked = runs.withColumns({"first_key": F.min("key").over(equal), "last_key": F.max("key").over(equal)})
    return marked.where(F.col("first_key") != F.col("last_key")).select("key", "first_key", "start")


def find_passages(documents: DataFrame) -> DataFrame:
    """Passages of PASSAGE_WORDS words or more that several documents share, wherever they stand.

    ``documents`` has ``doc_id`` and ``text``. Returns ``key`` (see
    :func:`document_key`), ``start`` and ``words`` of the passage in the
    document's words, ``first_key``, the document that keeps the passage, and
    ``is_copy``, false in that document. Null and empty texts have none, and
    repeats within a single document do not count.

    Every window of PASSAGE_WORDS words is kept by the document with the
    smallest key that has it, and neighbouring windows kept by the same one form
    a passage. Where a document shares one part with one document and the next
    with another, the two passages may overlap.
    """
    keyed = documents.select(document_key().alias("key"), "text")
    places = in_several(keyed.mapInArrow(chunks, RUNS)).groupBy("key").agg(F.collect_set("start").alias("places"))
    windows = keyed.join(places, "key").select("key", "text", "places").mapInArrow(passage_windows, RUNS)
    in_order = Window.partitionBy("key", "first_key").orderBy("start")
    ordered = in_several(windows).repartition("key").dropDuplicates(["key", "start"]).withColumn("run", F.col("start") - F.row_number().over(in_order))
    runs = ordered.groupBy("key", "first_key", "run").agg(F.min("start").alias("start"), F.count(F.lit(1)).alias("n"))
    return runs.select(
        "key", "start", (F.col("n") + PASSAGE_WORDS - 1).cast("int").alias("words"), "first_key", (F.col("key") != F.col("first_key")).alias("is_copy")
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row for each repeated passage of each document that has it.

    Returns ``doc_id``, ``start_word``, ``n_words``, ``first_doc_id``, the
    document in which the passage counts as the original, and ``is_copy``.
    """
    ids = documents.select(document_key().alias("key"), F.col("doc_id")).dropDuplicates(["key"])
    firsts = ids.select(F.col("key").alias("first_key"), F.col("doc_id").alias("first_doc_id"))
    found = find_passages(documents).join(ids, "key").join(firsts, "first_key")
    return found.select("doc_id", F.col("start").alias("start_word"), F.col("words").alias("n_words"), "first_doc_id", "is_copy")


def cut_words(text: str, spans: list[dict]) -> str:
    """Text without the words of some spans, which may overlap, each with what follows it up to the next word."""
    data, offsets = text_bytes(pa.array([text]))
    starts = np.append(find_words(data, offsets).starts, len(data))
    raw, kept, position = data.tobytes(), [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        kept.append(raw[position : starts[span["start"]]])
        position = max(position, starts[span["start"] + span["words"]])
    return b"".join([*kept, raw[position:]]).decode("utf-8", "replace")


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans; a text without spans stays as it is."""
    pairs = zip(texts, spans, strict=True)
    return pa.array([cut_words(t.as_py(), s.as_py()) if s.is_valid and t.is_valid else t.as_py() for t, s in pairs], pa.string())


def drop_copies(documents: DataFrame) -> DataFrame:
    """Documents with every repeated passage left in one of them and cut from the others.

    All rows and columns stay; ``text`` may be shorter, and empty if nothing of
    its own is left.
    """
    copies = find_passages(documents).where("is_copy")
    spans = copies.groupBy("key").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    keyed = documents.select(F.struct("*").alias("document"), document_key().alias("key"))
    cut = keyed.join(spans, "key", "left").select("document", F.arrow_udf(cut_spans, "string")("document.text", "spans").alias("cut"))
    return cut.select(*[F.col("cut").alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c) for c in documents.columns])
