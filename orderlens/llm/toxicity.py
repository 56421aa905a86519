"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet what offends is a sentence. The model
scores sentences, and a document is toxic when at least one of its sentences
is: their scores combine by noisy-or, 1 - (1 - p1)(1 - p2)... Trained from
the documents' labels, it then points at the sentences themselves.

Only sentences with a word that toxic documents favour count, and those with the same
such words count once, so that a text is not judged by its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import split_words

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
#: Leading bytes of a word that count beside the word itself, so that inflected forms are known.
STEMS = (4, 5, 6)
#: The model is fitted on about so many labelled documents, of whatever length.
FIT_DOCUMENTS = 6_000
#: A feature must occur in so many of these documents, and depend on the label with this chi-square value.
FEWEST_DOCUMENTS = 6
LEAST_DEPENDENCE = 30.0
#: Sentences from this score on offend: they are combined and reported.
SENTENCE_SCORE = 0.3

SCORE_TYPE = "struct<score:double,sentences:array<struct<number:int,score:double,text:string>>>"
_ARROW_SENTENCE = pa.struct([("number", pa.int32()), ("score", pa.float64()), ("text", pa.string())])


class ToxicityModel(NamedTuple):
    """Weights of the words and stems that speak for toxicity, and the log-odds of a sentence before they are added."""

    weights: dict[bytes, float]
    bias: float


def word_features(word: bytes) -> list[bytes]:
    """A word, and its leading bytes marked by a ``*``."""
    return [word, *[word[:n] + b"*" for n in STEMS if len(word) > n]]


def telling_sentences(text: str | None, features: Iterable[bytes]) -> Iterator[tuple[int, str, tuple[bytes, ...]]]:
    """Number and text of each sentence that has one of the features, with those it has."""
    telling = {word: own for word in set(split_words(text)) if (own := [f for f in word_features(word) if f in features])}
    if telling:
        for number, sentence in enumerate(SENTENCE_END.split(text)):
            if found := {f for word in telling.keys() & split_words(sentence) for f in telling[word]}:
                yield number, sentence, tuple(sorted(found))


def _softplus(x: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0.0, x)


def favoured_features(counts: Iterable[tuple[bytes, int, int]], documents: int, toxic: int) -> list[bytes]:
    """Features that toxic documents have more often than others, beyond chance.

    ``counts`` gives for each feature the documents that have it and the toxic ones among them.
    """
    kept = []
    for feature, with_it, with_both in counts:
        gap = with_both - with_it * toxic / documents
        spread = with_it * (documents - with_it) * toxic * (documents - toxic) / documents**3
        if with_it >= FEWEST_DOCUMENTS and gap > 0 and spread and gap * gap / spread >= LEAST_DEPENDENCE:
            kept.append(feature)
    return sorted(kept)


def fit_weights(bags: Iterable[tuple[Iterable[tuple[bytes, ...]], int]], steps: int = 400, penalty: float = 3e-3) -> ToxicityModel:
    """Fit weights by gradient descent on the noisy-or likelihood.

    Each bag stands for a document: the distinct sets of features of its
    sentences, and its label 0 or 1. A document without any says nothing.
    """
    owners, rows, columns, labels = [], [], [], []
    number: dict[bytes, int] = {}
    for document, (kinds, label) in enumerate(bags):
        labels.append(bool(label))
        for kind in kinds:
            rows += [len(owners)] * len(kind)
            columns += [number.setdefault(f, len(number)) for f in kind]
            owners.append(document)
    if not owners:
        return ToxicityModel({}, -math.inf)
    toxic = np.array(labels)
    owner, row, column = (np.array(x, dtype=np.int64) for x in (owners, rows, columns))
    weights, bias = np.zeros(len(number)), -6.0
    mean, square = np.zeros(len(number) + 1), np.zeros(len(number) + 1)
    for step in range(1, steps + 1):
        odds = bias + np.bincount(row, weights[column], len(owner))
        total = np.bincount(owner, _softplus(odds), len(toxic))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0) / len(toxic)
        slope = pull[owner] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(column, slope[row], len(number)) + penalty * weights / len(toxic), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - change[:-1], float(bias - change[-1])
    return ToxicityModel({f: float(weights[i]) for f, i in sorted(number.items()) if weights[i] > 0.05}, bias)


def score_text(text: str | None, model: ToxicityModel) -> tuple[float, list[dict]]:
    """Noisy-or score of a text over its offending sentences, and these.

    Without any, the worst sentence alone counts, so that many plain
    sentences do not add up. A text without telling words scores 0.
    """
    scores: dict[tuple[bytes, ...], float] = {}
    found = []
    for number, sentence, features in telling_sentences(text, model.weights):
        score = scores.get(features)
        if score is None:
            score = scores[features] = 1 - math.exp(-_softplus(model.bias + sum(model.weights[f] for f in features)))
        if score >= SENTENCE_SCORE:
            found.append({"number": number, "score": score, "text": sentence})
    offending = [1 - score for score in scores.values() if score >= SENTENCE_SCORE]
    return 1 - math.prod(offending) if offending else max(scores.values(), default=0.0), found


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a task by ``feature``: all with it and the ``toxic`` ones among them."""
    every, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            own = {f for word in set(split_words(text.as_py())) for f in word_features(word)}
            every.update(own)
            if label:
                toxic.update(own)
    yield pa.RecordBatch.from_arrays(
        [pa.array(every.keys(), pa.binary()), pa.array(every.values(), pa.int64()), pa.array([toxic[f] for f in every], pa.int64())],
        names=["feature", "documents", "toxic"],
    )


def fit_on_sample(documents: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. A hash of the id draws about ``most`` labelled documents of any
    length. Their texts stay with the tasks; only the telling features and
    the sets of them that sentences have come back. Null labels do not
    count. Without documents of both labels every text scores 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = most / max(most, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = documents.select("doc_id", "text").join(drawn, "doc_id").select("text", F.col("toxic").cast("int")).checkpoint()
    size = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = sample.mapInArrow(count_features, "feature binary, documents long, toxic long").groupBy("feature").agg(F.sum("documents").alias("n"), F.sum("toxic").alias("toxic"))
    # In so many documents or more; far fewer words than the sample holds.
    frequent = counts.where((F.col("n") >= FEWEST_DOCUMENTS) & (F.col("toxic") * size[0] > F.col("n") * size[1]))
    features = frozenset(favoured_features((tuple(r) for r in frequent.toLocalIterator()), *size))

    @F.arrow_udf("array<array<binary>>")
    def kinds(texts: pa.Array) -> pa.Array:
        sets = [sorted({found for _, _, found in telling_sentences(x.as_py(), features)}) for x in texts]
        return pa.array(sets, pa.list_(pa.list_(pa.binary())))

    bags = sample.select(kinds(F.col("text")).alias("kinds"), "toxic").toArrow().to_pylist()
    return fit_weights(sorted((sorted(tuple(map(bytes, k)) for k in bag["kinds"]), bag["toxic"]) for bag in bags))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of a whole text's ``score`` from 0 to 1 and its offending ``sentences``."""

    @F.arrow_udf(SCORE_TYPE)
    def score(texts: pa.Array) -> pa.Array:
        scored = [score_text(x.as_py(), model) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in scored], pa.float64()), pa.array([x for _, x in scored], pa.list_(_ARROW_SENTENCE))],
            ["score", "sentences"],
        )

    return score(text)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` and ``toxic_sentences`` to documents with a ``text``.

    Input columns of these names are replaced; all others, and all rows, stay.
    Null and empty texts, and an empty table, are fine; texts without telling words score 0.
    """
    scored = documents.withColumn("toxicity", toxicity(F.col("text"), model))
    return scored.withColumn("toxic_sentences", F.col("toxicity.sentences")).withColumn("toxicity", F.col("toxicity.score"))
