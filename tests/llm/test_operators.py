"""Corpus operators against plain versions of themselves, on small tables with odd rows.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import byte_bpe, contamination, counting_transducer, jobs, licences, mixture, near_duplicates, personal_data, quality_rules, superminhash, token_counts, token_store, url_rules, vector_links
from tests.llm import plain

PASSAGE = "the quick survey of northern harbours found seventeen wooden piers and two stone quays in use"
VOCABULARY = [f"word{n}" for n in range(60)]


def sentence(seed: int, length: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=length))


def edited(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = f"other{place}"
    return " ".join(words)


TEXTS = {
    0: sentence(0, 80),
    1: edited(sentence(0, 80), 7),
    2: edited(sentence(0, 80), 7, 40),
    3: edited(sentence(0, 80), 7, 40, 60),
    4: sentence(0, 80).upper(),
    5: None,
    6: "",
    7: " \n\t",
    8: "Pier",
    9: "pier",
    10: "two words",
    11: f"{sentence(1, 30)} {PASSAGE}, {sentence(2, 5)}",
    12: f"{sentence(3, 900)} {PASSAGE}",
    13: "Write to ana.b+c@mail.example.org, or a@b.c_d@e.f; call +49 (30) 555-01234 or 192.168.0.256 and 10.0.0.1.2.3.4.5",
    14: "card 4111 1111 1111 1111, no card 4111 1111 1111 1112; ÄÖ x@y.z 😀 8.8.8.8",
    15: "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0 under the mit license",
    16: "<|endoftext|> isn't it's  we'll　'tis 'sale  x\u0085y " + "z" * 5000,
    17: "1." * 3000 + " " + "a." * 3000 + "@" + "9" * 3000,
    18: sentence(4, 20000),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc, text, "en" if doc % 3 else None, f"site{doc % 4}", 1, "x") for doc, text in TEXTS.items()]
    # Columns that operators do not know, named like some of their own.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node int, words string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_path()


def test_near_duplicates(docs, no_docs):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.near_duplicates(docs, 4, 80).collect()}
    assert found == plain.duplicates(TEXTS, 4, 80)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity():
    left, right = superminhash.mix(np.arange(1000, dtype=np.uint64)), superminhash.mix(np.arange(100, 1100, dtype=np.uint64))
    same = superminhash.signature(left, 1024) == superminhash.signature(right, 1024)
    assert abs(same.mean() - 900 / 1100) < 0.04


def test_contamination(spark, docs, no_docs):
    items = {1: PASSAGE, 2: PASSAGE.upper(), 3: "Pier", 4: None, 5: "...", 6: "not in any text at all", 7: "two words"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {row.doc_id: (row.n_words, row.n_hit, set(row.item_ids)) for row in contamination.find_contamination(docs, table, 13).collect()}
    assert found == plain.contamination(TEXTS, items, 13)
    assert found[11][1] == len(PASSAGE.split())
    assert contamination.find_contamination(no_docs, table).count() == 0
    assert {row.n_hit for row in contamination.find_contamination(docs, table.where("false")).collect()} == {0}


def test_formats_of_personal_data(docs, no_docs):
    found = {row.doc_id: [tuple(span) for span in row.base] for row in personal_data.find_personal_data(docs).collect()}
    assert found == {doc: plain.personal(text) for doc, text in TEXTS.items()}
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_context_names_unknown_identifiers(spark):
    rows = [(n, f"my contact number +49 30 555 01{n:03d} works") for n in range(30)] + [(99, "my contact number AB12-3456 works"), (98, "room code AB12-3456")]
    added = {row.doc_id: [tuple(span) for span in row.added] for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert added[99] == [("phone", 18, 27)]
    assert added[98] == []


def test_context_search_goes_on_from_what_it_finds(spark):
    # Made-up numbers and keys.
    phones = [f"my contact number +49 30 555 01{n:03d} works" for n in range(60)]
    members = [f"{before} AB12-{n:04d} works" for n in range(6) for before in ("my contact number", "the badge holder")]
    keys = [f'here token = "{n:040x}" ends'.replace("000", "a1c") for n in range(6)]
    rows = list(enumerate([*phones, *members, *keys, 'other token = "pass-2025" ends']))
    added = {row.doc_id: [tuple(span) for span in row.added] for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [added[n] for n in range(60, 72)] == [[("phone", 18, 27)], [("phone", 17, 26)]] * 6
    assert [added[n] for n in range(72, 79)] == [[("key", 14, 54)]] * 6 + [[("key", 15, 24)]]


@pytest.mark.parametrize("context", ["mi número", "номер телефона", "कृपया संख्या", "我的电话：", "téléphone ="])
def test_contexts_of_all_scripts(spark, context):
    # Made-up numbers.
    rows = [(n, f"{context} +49 30 555 01{n:03d}") for n in range(30)] + [(99, f"{context} AB12-3456"), (98, "mi numero AB12-3456")]
    added = {row.doc_id: [span.kind for span in row.added] for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (added[99], added[98]) == (["phone"], [])


def test_context_with_few_known_identifiers_names_none(spark):
    # Made-up numbers: a third of what follows the two words are phone numbers.
    rows = [(n, f"please see page +49 30 555 01{n:03d} now" if n % 3 == 0 else f"please see page AB12-{n:04d} now") for n in range(60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("size(added) > 0").count() == 0


def test_licence_phrases(docs, no_docs):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = {row.doc_id: row for row in licences.scan_licences(docs).collect()}
    assert {doc: [tuple(place) for place in row.places] for doc, row in found.items()} == {doc: plain.phrase_places(text, phrases) for doc, text in TEXTS.items()}
    assert found[15].labels == ["apache-2", "cc-by-nc", "mit"]
    assert found[0].labels == [] and found[0].score == 0
    assert licences.scan_licences(no_docs).count() == 0


def test_licence_notice_with_changed_words(spark):
    text = "Redistribution and use in source and binary forms, with or without any modification, are permitted"
    row = licences.scan_licences(spark.createDataFrame([(1, text), (2, "use in binary forms")], "doc_id long, text string")).orderBy("doc_id").first()
    assert row.labels == ["bsd"] and row.places == []


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "https://example.NET/en", "http://xexample.com/de/", "http://b.example.com/de/2?x=/", "http://w.org/fr/#a", "http://w.org?/fr/", "http://net/", "http://net", "no scheme/net/", None, "", "https://cheap-pills.w.org/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {rule: verdict for verdict, rule in map(str.split, url_rules.SITE_RULES)}
    found = {row.page_id: row for row in url_rules.judge_urls(pages).collect()}
    for page, url in enumerate(urls):
        row, (host, path, rule) = found[page], plain.url_verdict(url, rules)
        assert (row.host, row.path, row.rule if row.rule in rules else None) == (host, path, rule)
        assert rule is None or row.verdict == rules[rule]
    assert found[11].verdict == "block" and found[9].verdict == "allow"
    assert url_rules.judge_urls(pages.where("false")).count() == 0


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_hundreds_of_url_rules(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", broadcast)
    sites = [f"{a}.{b}/{path}" for a in ("shop", "a-b", "x1", "bücher", "q.e") for b in ("com", "org", "co.uk") for path in ("", "en/", "en/new", "E", "a.b/(c", "\\E/")]
    rules = {site: ("block", "allow")[n % 2] for n, site in enumerate([*sites, *(f"host{n}.net/" for n in range(300)), "日本/"])}
    urls = [f"http://{prefix}{site}{end}" for n, site in enumerate(rules) for prefix, end in [("", ""), ("www.", "x?y"), ("my", "")][: 1 + (n < 100) * 2]]
    table = url_rules.rule_table(spark, ["# made-up rules", "", *(f"{verdict}  {site}" for site, verdict in rules.items())])
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), table, otherwise="none").collect()
    expected = [plain.url_verdict(url, rules)[2] for url in urls]
    assert {row.page_id: (row.rule, row.verdict) for row in found} == {page: (rule, rules.get(rule, "none")) for page, rule in enumerate(expected)}


def test_every_page_row_gets_a_verdict(spark):
    rows = [(1, "http://w.org/a?x=1"), (1, "http://w.org/a?x=2"), (1, "http://w.org/a?x=2"), (None, None), (None, None)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"))
    assert sorted((row.page_id or 0, row.path) for row in found.collect()) == [(0, "")] * 2 + [(1, "/a")] * 3


def test_word_rules_are_told_apart_from_site_rules(spark, scratch):
    urls = ["http://casino.w.org/a", "http://casino.example.net/en/1", "http://poker.net/", "http://w.org/casino", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    found = [(row.rule, row.verdict, row.word_rule) for row in jobs.url_verdicts(spark, scratch).orderBy("page_id").collect()]
    assert found == [(None, "block", "*casino*"), ("example.net/en/", "allow", None), ("net/", "block", None), (None, "allow", None), (None, "allow", None)]


def test_pieces_and_counts_are_those_of_the_library(tokenizer):
    signs = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "a", "é", "1", "٣", "!", " ", "　", "\x1c", "x" * 20, "\x00", "😀", "<|endoftext|>", "I'm", " the", "tion"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(4000)]
    bpe = byte_bpe.load(tokenizer)
    wanted = [bpe.whole(text) for text in texts]
    ids, counts = bpe.encode(texts)
    assert counts.tolist() == list(map(len, wanted)) and ids.tolist() == [token for tokens in wanted for token in tokens]
    assert counting_transducer.load(tokenizer).count(texts).tolist() == counts.tolist()
    # Chunks of a few characters meet inside words, blanks and signs.
    assert counting_transducer.TokenCounter(tokenizer, chunk_chars=5).count(texts[:800]).tolist() == counts[:800].tolist()


def test_token_counts(docs, no_docs, tokenizer):
    bpe = byte_bpe.load(tokenizer)
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in token_counts.count_tokens(docs, tokenizer).collect()}
    assert found == {doc: (len((text or "").encode()), len(bpe.whole(text or ""))) for doc, text in TEXTS.items()}
    assert token_counts.count_tokens(no_docs, tokenizer).count() == 0


def test_token_files_round_trip(spark, docs, no_docs, tokenizer, scratch):
    bpe = byte_bpe.load(tokenizer)
    token_store.write_tokens(docs, f"{scratch}/tokens", tokenizer, 2)
    rows = token_store.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    assert [row.tokens for row in rows] == [[*bpe.whole(TEXTS[doc] or ""), 2] for doc in sorted(TEXTS)]
    assert [row.start for row in rows] == [sum(len(other.tokens) for other in rows[:at]) for at in range(len(rows))]
    sums = {row.doc_id: row.ids_crc32 for row in token_store.token_checksums(token_store.read_tokens(spark, f"{scratch}/tokens")).collect()}
    assert sums == {row.doc_id: zlib.crc32(np.array(row.tokens, "<u4").tobytes()) for row in rows}
    token_store.write_tokens(no_docs, f"{scratch}/none", tokenizer, 2)
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    near = base[:20] + rng.standard_normal((20, 16)) * 0.12
    rows = {n: vector.tolist() for n, vector in enumerate([*base, *near, base[3], base[3] * 1e-3])}
    odd = {100: None, 101: [], 102: [0.0] * 16, 103: [None, *[1.0] * 15], 104: [float("nan")] * 16, 105: [float("inf")] * 16, 106: [1.0, 2.0]}
    table = spark.createDataFrame(list((rows | odd).items()), "vec_id long, embedding array<double>")
    found = {row.vec_id: (row.n_links, row.component_id) for row in vector_links.link_vectors(table).collect()}
    units = {n: np.array(vector) / np.linalg.norm(vector) for n, vector in rows.items()}
    links = [(a, b) for a in units for b in units if a < b and units[a] @ units[b] >= 0.95]
    root = plain.components(rows | odd, links)
    assert len(links) > 10
    assert found == {n: (sum(n in link for link in links), root[n]) for n in rows | odd}
    assert vector_links.link_vectors(table.where("false")).count() == 0


def test_mixture_reaches_target_weights(spark):
    rows = [(n, " ".join(["w"] * 10), "en" if n % 10 else "de", f"s{n % 3}") for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    drawn = mixture.mix_sources(docs, levels, {"en": 3.0, "de": 1.0, "en/s0": 0.0}, share=0.5, epochs=2)
    tokens = {(row.lang, row.source): row.n for row in drawn.groupBy("lang", "source").agg(F.sum("n_tokens").alias("n")).collect()}
    # 15,000 tokens: 3,750 for de, which all of its sources can give within two epochs, 11,250 for en without s0.
    # Either source of en has 5 tokens left over, together one more document.
    english = sorted(tokens.pop(("en", source)) for source in ("s1", "s2"))
    assert english == [5620, 5630]
    assert tokens == {("de", "s0"): 1250, ("de", "s1"): 1250, ("de", "s2"): 1250}
    assert {row.epoch for row in drawn.where("lang = 'de'").select("epoch").distinct().collect()} == {0, 1}


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "lang string, source string, supply long")
    budgets = {row.source: row.budget for row in mixture.leaf_budgets(leaves, ["lang", "source"], {}, 400, 1).collect()}
    assert budgets == {"x": 10.0, "y": 190.0, "z": 200.0}
    scarce = {row.source: row.budget for row in mixture.leaf_budgets(leaves, ["lang", "source"], {}, 2005, 1).collect()}
    assert scarce == {"x": 10.0, "y": 995.0, "z": 1000.0}


def test_long_documents_leave_no_gap(spark):
    rows = [(0, 1000, "a"), *((n, 10, "b") for n in range(1, 201)), *((n, n - 300, "c") for n in range(301, 401)), (500, 2000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string")
    for seed in range(3):
        drawn = mixture.mix_sources(docs, {"source": F.col("source")}, {}, share=0.2, seed=seed, tokens=F.col("n_tokens"))
        tokens = {row.source: row.n for row in drawn.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
        # 2,010 tokens, 670 a source; the one document of source a is too long, so its siblings give its share.
        assert "a" not in tokens and sum(tokens.values()) == 2010
        assert drawn.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0


def test_mixture_of_odd_rows(docs, no_docs):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    drawn = mixture.mix_sources(docs, levels, {}, share=1.0)
    assert sorted(row.doc_id for row in drawn.collect()) == sorted(TEXTS)
    assert mixture.mix_sources(no_docs, levels, {}, share=1.0).count() == 0


def test_mixture_job_measures_tokens(spark, tokenizer, scratch):
    texts = ["x7" * 50, "one two three", "Donaudampfschifffahrt", ""] * 5
    rows = [(n, text, "en", "src1") for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    bpe = byte_bpe.load(tokenizer)
    drawn = jobs.source_mixture(spark, scratch).collect()
    assert drawn and all(row.n_tokens == len(bpe.whole(texts[row.doc_id])) for row in drawn)


def test_quality_rules_generalise(spark):
    rows = [(n, sentence(n, 60 + n % 50) if n % 3 else " ".join(f"{word}$$$" for word in sentence(n, 60).split()), int(n % 3 > 0)) for n in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    statistics = quality_rules.with_statistics(table)
    model = quality_rules.fit_quality(statistics, table.where("doc_id < 200").select("doc_id", "quality"))
    scores = {row.doc_id: row.score for row in statistics.select("doc_id", model.score().alias("score")).collect()}
    assert all((scores[n] >= 0.5) == bool(good) for n, _, good in rows[200:])
    assert 0 < len(model.rules) < 60


def test_quality_without_labels_of_both_kinds(spark, docs):
    statistics = quality_rules.with_statistics(docs)
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, None)], "doc_id long, quality int")
    assert {round(row.score, 6) for row in statistics.select(quality_rules.fit_quality(statistics, labels).score().alias("score")).collect()} == {round(2.5 / 3, 6)}
    assert {row.score for row in statistics.select(quality_rules.fit_quality(statistics, labels.where("false")).score().alias("score")).collect()} == {0.5}


def test_pipeline_keeps_clean_documents(spark, sf0001, tokenizer):
    before = jobs.table(spark, sf0001, "documents")
    kept = corpus_pipeline.keep_good_texts(spark, before, sf0001).checkpoint()
    assert kept.columns == before.columns
    labels = jobs.table(spark, sf0001, "labels")
    wrong = labels.where("quality = 1").join(before, "doc_id").join(kept, "doc_id", "left_anti").count()
    assert wrong <= 0.05 * labels.count()
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == ["doc_id", "start", "n_tokens", "tokens"]
    assert 0 < result.count() <= kept.count()
