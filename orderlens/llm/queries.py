"""Jobs that apply the corpus operators to the tables of a data folder.

Each job takes a session and the folder. Those that work on ``documents``
return one row for each of them unless their description says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe,
    decontamination,
    filter_audit,
    language,
    licenses,
    near_duplicates,
    passages,
    prefix_bpe,
    sharding,
    toxicity,
    url_trust,
    vector_search,
    whitening,
)
from orderlens.plans.workspace import shared_dir

#: Shards of the training corpus.
SHARDS = 24
#: Documents that score at least this are toxic.
TOXIC = 0.3
#: Steps of a unit in which embeddings are compared, and the matches for each query.
STEPS, MATCHES = 64, 20
#: Hosts and paths whose pages are wanted or not.
URL_RULES = [
    url_trust.Rule("allow", "com", "/"),
    url_trust.Rule("block", "example.com", "/en/"),
    url_trust.Rule("allow", "www.example.com", "/en/"),
    url_trust.Rule("block", "net", "/es/"),
    url_trust.Rule("block", "net", "/fr/"),
]
#: Tokenizer file within the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
#: Rank file of a tokenizer for many languages, in the same folder.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Steps of a unit, and what is added to them, in which embeddings are whitened, and the components that are kept.
FINE_STEPS, OFFSET, COMPONENTS = 1024, 100_000, 8


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder; the session's shared folder is set up for jobs that checkpoint."""
    shared_dir(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document, with where the plain names stand."""
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(n.phrase) for n in licenses.NAMES])
    base = F.filter("license_spans", lambda s: (s["edits"] == 0) & F.array_contains(names, s["phrase"]))
    found = scanned.select("doc_id", "license_words", "license_spans", base.alias("base"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform("base", lambda s: s["first_word"])
    match = F.transform("license_spans", lambda s: 1 - s["edits"] / F.length(s["phrase"]))
    return found.select(
        "doc_id", F.col("license_words").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("license_spans").alias("labels"),
        F.coalesce(F.array_max(match), F.lit(0.0)).alias("score"), F.col("license_spans").alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text that they decode to."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoded = bpe.encode_documents(read(spark, data_dir, "documents").select("doc_id", "text"), definition)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, decided by its id, and its shard once one more is added."""
    text = F.col("text")
    sized = read(spark, data_dir, "documents").select(
        "doc_id", sharding.text_size(text).alias("size"), F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32")
    )
    placed = sharding.shard_rows(sized, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents"))


def languages_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, with a letter model learned from the documents."""
    model = language.fit_on_sample(read(spark, data_dir, "documents"))
    return language.page_languages(read(spark, data_dir, "pages"), model)


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 closest embeddings for every vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), vector_search.whole_steps(F.col("embedding"), STEPS).alias("vector"))
    return vector_search.search(vectors.where(F.col("id") % 20 == 0), vectors, MATCHES)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or by its host's trust."""
    judged = url_trust.filter_urls(read(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row for each pair of document and item."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Toxicity model learned from three quarters of the labelled documents; the rest is held out."""
    labels = read(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit_on_sample(read(spark, data_dir, "documents"), labels)


def held_out() -> Column:
    """Whether a document's label is kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and the numbers of the sentences that offend."""
    scored = toxicity.score_documents(read(spark, data_dir, "documents").select("doc_id", "text"), toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
        F.transform("toxic_sentences", lambda s: s["number"]).alias("sentences"),
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share, one row for each document and passage."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row for each, with the share of variance that each explains."""
    steps = vector_search.whole_steps(F.col("embedding"), FINE_STEPS)
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.transform(steps, lambda x: x + OFFSET).alias("vector")).where(F.col("vector").isNotNull())
    fitted = whitening.fit_whitening(vectors, COMPONENTS)
    whitened = whitening.whiten_vectors(vectors, fitted)
    explained, error = F.array().cast("array<double>"), F.lit(0.0)
    if fitted is not None:
        explained = F.array(*[F.lit(float(v / fitted.total) if fitted.total else 0.0) for v in fitted.variances])
        error = F.lit(whitening.identity_error(vectors, fitted))
    parts = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), error.alias("identity_error"),
    )


def multilingual_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens by the multilingual vocabulary, and the digest of the bytes that they decode to."""
    definition = prefix_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    encoded = prefix_bpe.encode_documents(read(spark, data_dir, "documents").select("doc_id", "text"), definition)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, for every order of the filters."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    return filter_audit.filter_interactions(documents, read(spark, data_dir, "labels"))
