"""Language of web pages by Bayesian evidence fusion.

Four kinds of evidence add up as log-probabilities: how likely the text's
letters are in each language, the language that the markup declares, the
country that the address ends in, and what the host usually publishes. A
host's habits are counted over all its pages and smoothed towards those of its
domain, which lean on those of the suffix and, last, of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.url_trust import url_host
from orderlens.llm.words import small_batches, text_bytes

#: Hash buckets of three-byte sequences.
BUCKETS = 1 << 16
#: The model is fitted on about so many labelled texts, of any length.
FIT_TEXTS = 4_000
#: Neighbouring letters depend on each other, so a text counts as at most so many independent sequences.
INDEPENDENT = 40.0
#: Chance that a declared language, or the one usual under a country's suffix, is right.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
#: Pages of the wider group that weigh as much as the host's own.
SMOOTHING = 5.0
#: Country suffixes and the language that is usual there.
SUFFIX_LANGUAGES = {"at": "de", "ar": "es", "be": "fr", "cl": "es", "co": "es", "de": "de", "es": "es", "fr": "fr", "mx": "es", "uk": "en", "us": "en"}


class LetterModel(NamedTuple):
    """Languages, and the log-probability of each bucket of byte sequences in each."""

    languages: list[str]
    table: np.ndarray


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of each three-byte sequence, A-Z lower-cased."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    return ((low[:-2] * 65599 + low[1:-1] * 257 + low[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte sequences of a task's texts by ``lang`` and ``bucket``, long texts in pieces."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            own = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
            data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), dtype=np.uint8)
            for at in range(0, len(data) - 2, 1 << 20):
                own += np.bincount(_buckets(data[at : at + (1 << 20) + 2]), minlength=BUCKETS)
    for language, own in counts.items():
        found = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(own[found])], names=["lang", "bucket", "n"])


def fit_letters(texts: DataFrame) -> LetterModel:
    """Count byte sequences in texts with a ``text`` and a ``lang``; only the sums for each language leave the tasks."""
    sums = texts.select("lang", "text").mapInArrow(count_letters, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums.column("lang").to_pylist()))
    counts = np.full((len(languages), BUCKETS), 0.5)
    rows = np.array([languages.index(x) for x in sums.column("lang").to_pylist()], dtype=np.int64)
    counts[rows, sums.column("bucket").to_numpy()] += sums.column("n").to_numpy()
    return LetterModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32))


def fit_on_sample(documents: DataFrame, most: int = FIT_TEXTS) -> LetterModel:
    """Fit on about ``most`` documents of any length with a known ``lang``, drawn by a hash of ``doc_id``."""
    known = documents.where(F.col("lang").isNotNull())
    share = most / max(most, known.select("lang").count())
    return fit_letters(known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000)))


def letter_evidence(text: Column, model: LetterModel) -> Column:
    """Log-likelihood of a text in each language of the model; all 0 for a text of under three bytes."""

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        rows = []
        for part in small_batches(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", 1 << 20):
            data, offsets = text_bytes(part.column("text"))
            for start, end in zip(offsets, offsets[1:], strict=False):
                n = end - start - 2
                total = np.zeros(len(model.languages))
                for at in range(start, end - 2, 1 << 20):  # long texts in pieces
                    total += model.table[_buckets(data[at : min(end, at + (1 << 20) + 2)])].sum(axis=0, dtype=np.float64)
                rows.append(total * (min(n, INDEPENDENT) / n) if n > 0 else total)
        return pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))

    return evidence(text)


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """First two letters of the ``lang`` that the ``html`` element declares; empty without one."""
    return F.lower(F.regexp_extract(html, r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2})""", 1))


def _log_chance(value: Column, languages: list[str], right: float) -> Column:
    """Log-likelihood, for each language, of a hint that is right with chance ``right``; 0 for an unknown hint."""
    wrong = (1 - right) / max(1, len(languages) - 1)
    return F.array(*[
        F.when(value == x, F.log(F.lit(right))).when(value.isin(languages), F.log(F.lit(wrong))).otherwise(F.lit(0.0)) for x in languages
    ])


def _add(*arrays: Column) -> Column:
    total = arrays[0]
    for array in arrays[1:]:
        total = F.zip_with(total, array, lambda x, y: x + y)
    return total


def _best(scores: Column, languages: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, F.array_max(scores)).cast("int"))


def host_priors(guesses: DataFrame, languages: list[str]) -> DataFrame:
    """Pages of each language ``n`` of every ``host``, and their shares in the ``wider`` group, from one ``guess`` for each page.

    Counts are aggregated by host, by its last two labels, by its last one and
    over all; each level adds SMOOTHING pages distributed like the next. Pages
    without a host have only the shares over all.
    """
    counted = guesses.groupBy("host").agg(*[F.count_if(F.col("guess") == x).cast("double").alias(f"n{i}") for i, x in enumerate(languages)])
    own = F.array(*[F.col(f"n{i}") for i in range(len(languages))])
    hosts = counted.select("host", own.alias("n"), F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"))
    sums = [F.sum(F.col("n")[i]) for i in range(len(languages))]

    def smooth(n: Column, wider: Column) -> Column:
        total = F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(n, wider, lambda x, p: (x + SMOOTHING * p) / (total + SMOOTHING))

    totals = [x or 0.0 for x in hosts.agg(*sums).first()]
    overall = F.array(*[F.lit((x + 1) / (sum(totals) + len(totals))) for x in totals])
    suffixes = hosts.groupBy("suffix").agg(F.array(*sums).alias("all")).select("suffix", smooth(F.col("all"), overall).alias("by_suffix"))
    domains = hosts.groupBy("suffix", "domain").agg(F.array(*sums).alias("all")).join(suffixes, "suffix")
    domains = domains.select("domain", smooth(F.col("all"), F.col("by_suffix")).alias("by_domain"))
    known = F.col("host") != ""
    return hosts.join(domains, "domain").select(
        "host", F.when(known, F.col("n")).otherwise(F.transform("n", lambda x: F.lit(0.0))).alias("n"),
        F.when(known, F.col("by_domain")).otherwise(overall).alias("wider"),
    )


def prior_without(guess: Column, languages: list[str]) -> Column:
    """Log-prior of a page from its host's ``n`` pages but itself, and ``wider``, the shares in the wider group."""
    others = F.zip_with("n", F.array(*map(F.lit, languages)), lambda n, x: F.greatest(n - (x == guess).cast("double"), F.lit(0.0)))
    total = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(others, "wider", lambda n, p: F.log((n + SMOOTHING * p) / (total + SMOOTHING)))


def page_languages(pages: DataFrame, model: LetterModel) -> DataFrame:
    """Language of every page: ``page_id``, ``host``, ``declared``, ``language`` and its ``probability``.

    ``pages`` has ``page_id``, ``url`` and ``html``; each may be null, and
    other columns are ignored. Evidence that a page lacks does not count; a
    page without any gets the most frequent language of all pages. Of equally
    likely languages the alphabetically first is named. Every row has a result,
    which is null if the model knows no language.
    """
    languages = model.languages
    if not languages:
        unknown = F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability")
        return pages.select("page_id", url_host(F.col("url")).alias("host"), declared_language(F.coalesce("html", F.lit(""))).alias("declared"), *unknown)
    host, html = url_host(F.col("url")), F.coalesce("html", F.lit(""))
    read = pages.select("page_id", host.alias("host"), declared_language(html).alias("declared"), letter_evidence(visible_text(html), model).alias("letters"))
    suffix = F.element_at(F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair]), F.substring_index("host", ".", -1))
    hints = [_log_chance(F.col("declared"), languages, DECLARED_RIGHT), _log_chance(suffix, languages, SUFFIX_RIGHT)]
    seen = read.withColumn("evidence", _add(F.col("letters"), *hints)).drop("letters")
    seen = seen.withColumn("guess", _best(F.col("evidence"), languages)).checkpoint()
    priors = host_priors(seen.select("host", "guess"), languages)
    joined = seen.join(priors, "host").select("page_id", "host", "declared", _add(F.col("evidence"), prior_without(F.col("guess"), languages)).alias("odds"))
    weight = F.aggregate(F.transform("odds", lambda x: F.exp(x - F.array_max("odds"))), F.lit(0.0), lambda a, b: a + b)
    return joined.select("page_id", "host", "declared", _best(F.col("odds"), languages).alias("language"), (1 / weight).alias("probability"))
