"""Corpus operators against brute force, round trips and held-out labels, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import bpe, decontamination, language, licenses, near_duplicates, passages, sharding, toxicity, url_trust, vector_search
from orderlens.llm.components import connected_components
from orderlens.llm.words import WINDOW, find_words, split_words, text_bytes

#: Ids and texts with extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, key string, n int"
ODD_TEXTS = [None, "", " ", "one", "...!?", "É ü 1", "x" * 5000, "same words again", "same words again"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "k", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_words_match_a_pattern_and_survive_long_texts():
    texts = ["The Cat, the-cat!", None, "Éa b", "", "a" * (WINDOW + 10) + " b", "the"]
    data, offsets = text_bytes(pa.array(texts))
    words = find_words(data, offsets)
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        assert [w.decode() for w in split_words(text)] == expected
        assert words.bounds[i + 1] - words.bounds[i] == len(expected)
    assert words.hashes[0] == words.hashes[2] == words.hashes[-1] != words.hashes[1]


def test_license_names_match_brute_force(spark):
    draw = random.Random(3)
    pool = ["mit", "license", "apache", "general", "public", "summit", "the"]
    texts = [" ".join(draw.choices(pool, k=60)) for _ in range(40)] + ODD_TEXTS
    rows = licenses.scan_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in split_words(row.text)]
        expected = sorted(
            (i, n.phrase) for n in licenses.NAMES for i in range(len(words)) if words[i : i + len(n.phrase.split())] == n.phrase.split()
        )
        names = {n.phrase for n in licenses.NAMES}
        assert sorted((s.first_word, s.phrase) for s in row.license_spans if s.edits == 0 and s.phrase in names) == expected
        assert row.license_words == len(words)


def test_license_notices_survive_edits():
    _, found = licenses.scan_text("x Licenced under the Apach License, Version 2.0 y")
    assert ("apache", 1) in {(label, first) for label, _, first, _, _ in found}
    assert licenses.scan_text("a summit license plate")[1] == []
    for text in ("the it license fee", "a kit license", "we emit license data", "mist license"):
        assert licenses.scan_text(text)[1] == [], text
    assert [found[0] for found in licenses.scan_text("under the MIT licence")[1]] == ["mit"]


def test_bpe_equals_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "a<|endoftext|>b <|endoftext|>", "don't  stop\n\n 12,5 ‍\U0001f600", prose(1, 300), "ab" * 4000]
    for row in bpe.encode_documents(documents(spark, texts), bpe.read_definition(path)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "")


def test_shards_grow_without_other_moves(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id").withColumn("before", F.lit("x")).withColumn("shard", F.lit(99))
    placed = sharding.shard_rows(rows, "doc_id", 7, rows_per_span=50).toPandas()
    assert (placed.before == "x").all() and len(placed) == 5000
    assert ((placed.shard == placed.grown_shard) | (placed.grown_shard == 7)).all()
    assert 400 < (placed.grown_shard == 7).sum() < 850
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own))) and 550 < len(own) < 880


def classes_by_brute_force(texts):
    runs = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split_words(t)) else set() for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            union = runs[i] | runs[j]
            if (texts[i] or "") == (texts[j] or "") or union and len(runs[i] & runs[j]) >= 0.8 * len(union):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("group", [near_duplicates.GROUP_SHINGLES, 5000])
def test_near_duplicates_match_brute_force(spark, group):
    base = prose(7, 200).split()
    texts = [prose(i, 80) for i in range(30)] + ODD_TEXTS
    for i in range(60):
        edited = list(base)
        for at in random.Random(i).sample(range(200), i % 7):
            edited[at] = f"new{i}"
        texts.append(" ".join(edited))
    label = classes_by_brute_force(texts)
    found = near_duplicates.near_duplicate_classes(documents(spark, texts), group)
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(label))


@pytest.mark.parametrize("group", [near_duplicates.GROUP_SHINGLES, 5000])
def test_families_of_copies_join_by_any_pair_that_is_similar(spark, group):
    texts = []
    for family in range(12):
        draw = random.Random(family)
        base = prose(family, 600).split()
        changes = {at: f"other{at}" for at in range(20, 580, 43)}
        for i in range(24):
            edits = dict(changes) if i % 2 else {}
            for at in draw.sample(sorted(changes), draw.randint(0, 1)):  # some copies are nearer to the other side
                edits[at] = base[at] if i % 2 else changes[at]
            edits[draw.randrange(600)] = f"own{i}"
            texts.append(" ".join(edits.get(at, word) for at, word in enumerate(base)))
    found = near_duplicates.near_duplicate_classes(documents(spark, texts), group)
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(classes_by_brute_force(texts)))


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    texts = [f"{prose(i, 100)} {(prose(i + 50, 20) + ' ') * times}" for i in range(12) for times in (2, 200)]
    found = near_duplicates.near_duplicate_classes(documents(spark, texts))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i in range(24)}


def test_components_of_a_long_chain(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 800)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(501)} | {900: 800, 800: 800}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [draw.integers(-2, 3, 6).astype(float).tolist() for _ in range(300)]
    vectors[5], vectors[6], vectors[7] = None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>")
    rows = rows.select("id", vector_search.whole_steps(F.col("v"), 1).alias("vector"))
    found = vector_search.search(rows.where("id % 20 == 0"), rows, 4).collect()
    sound = [i for i in range(300) if i not in (5, 6, 7)]
    for query in range(0, 300, 20):
        best = sorted((-int(np.dot(vectors[query], vectors[i])), i) for i in sound if i != query)[:4]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_url_rules_and_trust(spark):
    link = '<a class="x" href="https://{}/page">x</a>'
    pages = spark.createDataFrame([
        (1, "http://good.com/a", link.format("friend.org")), (2, "https://WWW.example.com/en/x?y", None), (3, "http://example.com/en/x", ""),
        (4, "http://a.net/es/1", ""), (5, "http://friend.org/", ""), (6, "http://farm.info/", link.format("a.net")), (7, None, None),
        (8, "no address", "<a href='/local'>"), (9, "http://good.com", ""), (10, "ftp://notnet/es/", ""),
    ], "page_id long, url string, html string")
    rules = [url_trust.Rule(*r) for r in [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.filter_urls(pages, rules).collect()}
    assert found == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("example.com", "/en/x", "example.com/en/", "block"), 4: ("a.net", "/es/1", "net/es/", "block"),
        5: ("friend.org", "/", None, "allow"), 6: ("farm.info", "/", None, "block"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("good.com", "", None, "allow"), 10: ("notnet", "/es/", None, "allow"),
    }


def test_large_link_farms_are_blocked(spark):
    link = '<a href="http://bad.net/">x</a>'
    pages = spark.createDataFrame([(0, "http://bad.net/", "")] + [(i, f"http://farm{i}.info/", link) for i in range(1, 301)], "page_id long, url string, html string")
    found = url_trust.filter_urls(pages, [url_trust.Rule("block", "bad.net", "/")])
    assert found.where("verdict = 'block'").count() == 301


def test_leaks_are_found_in_any_order(spark):
    item = prose(11, 40).split()
    moved = " ".join(item[20:] + ["between"] + item[:20])
    texts = [*ODD_TEXTS, f"{prose(1, 50)} {moved} {prose(2, 50)}", " ".join(item[:15]), prose(3, 200)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(len(ODD_TEXTS), 1, 1.0)]
    assert decontamination.drop_leaks(documents(spark, texts), benchmark).count() == len(texts) - 1


def test_toxicity_finds_the_sentence(spark):
    # The insult is an invented word.
    draw = random.Random(2)
    bad = [draw.random() < 0.3 for _ in range(400)]
    texts = [f"{prose(i, 30)}. {'You are a grumblefig' if b else 'You are a neighbour'}! {prose(i + 999, 20)}." for i, b in enumerate(bad)]
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad[:300])] + [(300, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_sample(documents(spark, texts), labels)
    assert all((toxicity.score_text(t, model)[0] >= 0.3) == b for t, b in zip(texts[300:], bad[300:], strict=True))
    assert [s["number"] for s in toxicity.score_text(texts[bad.index(True)], model)[1]] == [1]
    assert toxicity.score_text(None, model) == (0.0, [])
    long = "You are a neighbour. " * 50_000 + "Plain words follow. " * 50_000
    assert toxicity.score_text(long, model)[0] < 0.3 <= toxicity.score_text(long + "A grumblefig.", model)[0]
    alike = toxicity.fit_on_sample(documents(spark, texts), labels.where("toxic = 1"))
    assert toxicity.score_text(texts[bad.index(True)], alike) == (0.0, [])
    assert toxicity.score_text("a", toxicity.fit_on_sample(documents(spark, texts).limit(0), labels)) == (0.0, [])


def test_toxicity_scores_combine_by_noisy_or():
    model = toxicity.ToxicityModel({b"aa": 6.0, b"bb": 5.5, b"cc": 2.0}, -5.0)
    single = {word: 1 - 1 / (1 + np.exp(model.weights[word.encode()] - 5)) for word in ("aa", "bb", "cc")}
    score, sentences = toxicity.score_text("Aa. x. Bb! cc. aa. dd.", model)
    assert score == pytest.approx(1 - (1 - single["aa"]) * (1 - single["bb"]))
    assert [(s["number"], s["text"]) for s in sentences] == [(0, "Aa."), (2, "Bb!"), (4, "aa.")]
    assert toxicity.score_text("cc. cc cc. x", model) == (pytest.approx(single["cc"]), [])


def test_passages_stay_in_one_document(spark):
    shared = prose(21, 90)
    texts = [*ODD_TEXTS, f"{prose(1, 60)} {shared} {prose(2, 60)}", f"{prose(3, 77)} inserted {shared}", f"{shared} {prose(4, 20)}", prose(5, 300)]
    rows = documents(spark, texts)
    assert {r.doc_id for r in passages.repeated_passages(rows).collect()} == {len(ODD_TEXTS) + i for i in range(3)}
    cut = passages.drop_copies(rows)
    assert cut.columns == rows.columns
    after = {r.doc_id: r.text for r in cut.collect()}
    middle = " ".join(shared.split()[30:60])
    assert sum(middle in (t or "") for t in after.values()) == 1
    assert all(after[i] == t for i, t in enumerate(texts) if not t or shared not in t)


def test_common_phrases_from_different_documents_are_no_passage(spark):
    phrases = [prose(i, 12) for i in range(40)]
    mixed = [" ".join(random.Random(i).sample(phrases, 30)) for i in range(6)]
    texts = [*[f"{prose(i + 100, 30)} {phrase} {prose(i + 200, 30)}" for i, phrase in enumerate(phrases)], *mixed]
    texts += [f"{prose(i, 40)} {prose(999, 49)} {prose(i + 50, 40)}" for i in (300, 301)]
    rows = documents(spark, texts)
    assert passages.repeated_passages(rows).isEmpty()
    assert {r.doc_id: r.text for r in passages.drop_copies(rows).collect()} == dict(enumerate(texts))


def test_every_document_with_a_passage_has_its_row(spark):
    common = ["of the", "and", "in a", "to", "it is", "for"]
    draw = random.Random(8)
    talk = lambda seed, words: " ".join(f"{word} {draw.choice(common)}" for word in prose(seed, words).split())
    shared = [talk(i, 40) for i in range(10)]
    texts = [talk(100 + i, 60) for i in range(100)] + [f"{talk(300 + i, 20)} start{i} {shared[i % 10]} end{i} {talk(400 + i, 20)}" for i in range(30)]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in found) == list(range(100, 130))
    for row in found:
        words = texts[row.doc_id].split()[row.start_word : row.start_word + row.n_words]
        assert " ".join(words) == shared[row.doc_id % 10]
        assert row.is_copy == (row.doc_id != row.first_doc_id) and row.first_doc_id % 10 == row.doc_id % 10
    assert sum(not r.is_copy for r in found) == 10


def test_passages_equal_all_shared_windows(spark):
    draw, size = random.Random(5), passages.PASSAGE_WORDS
    pool = [prose(i, draw.randint(50, 75)).split() for i in range(12)]
    texts = [[w for _ in range(4) for w in (*prose(draw.random(), draw.randint(0, 40)).split(), *draw.choice(pool))] for _ in range(40)]
    texts += [["la"] * 120, ["la"] * 70, "tick tock now".split() * 30, "tock now tick".split() * 25, pool[0][:50], pool[1][:49], texts[0], texts[0]]
    texts += [[*prose(77, 60_000).split(), *pool[2]]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    owners = defaultdict(set)
    for i, text in enumerate(texts):
        for start in range(len(text) - size + 1):
            owners[" ".join(text[start : start + size])].add(i)
    shared = {(i, start) for i, text in enumerate(texts) for start in range(len(text) - size + 1) if len(owners[" ".join(text[start : start + size])]) > 1}
    found = passages.repeated_passages(rows.union(rows.limit(3))).collect()
    assert {(r.doc_id, start) for r in found for start in range(r.start_word, r.start_word + r.n_words - size + 1)} == shared


def test_an_insertion_changes_only_the_chunks_around_it():
    words = prose(3, 2000).split()
    texts = pa.array([" ".join(words), " ".join([*words[:1000], "inserted", *words[1000:]])])
    rows = pa.Table.from_batches(passages.chunks([pa.record_batch({"key": pa.array([0, 1]), "text": texts})])).to_pylist()
    before, after = ({r["digest"] for r in rows if r["key"] == key} for key in (0, 1))
    assert len(before) > 300 and len(before ^ after) < 30


def test_page_languages_use_all_evidence(spark):
    # Two invented languages.
    texts = [("aba bab abba " * 50, "xa"), ("non mon nomon " * 200_000, "xb"), (None, "xb")]
    model = language.fit_letters(spark.createDataFrame(texts, "text string, lang string"))
    pages = [(i, "http://h.example.org/", f'<html lang="xa"><p>{"abba bab " * 9}</p>') for i in range(9)]
    pages += [(20, "http://h.example.org/2", None), (21, None, "<p>non mon nomon non mon</p>"), (22, None, None)]
    found = {r.page_id: r.language for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert found == {i: "xa" for i in range(9)} | {20: "xa", 21: "xb", 22: "xa"}


def test_a_page_says_nothing_about_its_own_host(spark):
    guesses = spark.createDataFrame([("a.org", "xa"), ("b.org", "xb"), ("b.org", "xb"), ("", "xa")], "host string, guess string")
    priors = guesses.join(language.host_priors(guesses, ["xa", "xb"]), "host").select("host", language.prior_without(F.col("guess"), ["xa", "xb"]).alias("p"), "wider")
    found = {r.host: r for r in priors.collect()}
    for host in ("a.org", ""):
        assert found[host].p == pytest.approx(np.log(found[host].wider))
    own = (np.array([0, 1]) + language.SMOOTHING * np.array(found["b.org"].wider)) / (1 + language.SMOOTHING)
    assert found["b.org"].p == pytest.approx(np.log(own))


def test_pages_without_a_known_language(spark):
    pages = spark.createDataFrame([(1, "http://h.de/", '<html lang="de">x'), (2, None, None)], "page_id long, url string, html string")
    model = language.fit_on_sample(spark.createDataFrame([(1, "x", None)], "doc_id long, text string, lang string"))
    assert sorted((r.page_id, r.declared, r.language) for r in language.page_languages(pages, model).collect()) == [(1, "de", None), (2, "", None)]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        licenses.scan_licenses(none), sharding.shard_rows(none, "doc_id", 3), near_duplicates.near_duplicate_classes(none),
        vector_search.search(vectors, vectors), decontamination.find_leaks(none, benchmark), passages.repeated_passages(none), passages.drop_copies(none),
        url_trust.filter_urls(spark.createDataFrame([], "page_id long, url string, html string"), []),
        toxicity.score_documents(none, toxicity.ToxicityModel({}, -9.0)),
    ):
        assert result.count() == 0
