"""Corpus operators against plain Python, on rows made up for the test: nulls, empty texts, ties and odd columns."""

import os
import re
import zlib

import pytest
import xxhash

from basketflow.llm import decontaminate, language_id, quality_rules, source_mix, token_counts, token_files, url_filter

TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "A b c d e f g h i j k l",
    "a b c d e f g h i j k l",
    "x y z w v x y z w v x y z w v # $",
    "line one here\nline one here\n\n \nother",
    " don't stop\n\n  now <|endoftext|> é ü  \n",
    "the quick brown fox jumps over the lazy dog and runs far away home",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long").repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_statistics_match_plain_python(docs):
    judged = quality_rules.judge_documents(docs, [])
    for r in judged.collect():
        text, words = r.row.text or "", _words(r.row.text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if _words(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_learned_rule_rejects_symbols(spark):
    clean = [(i, f"plain words number {i} make up a clean text without any marks", 1) for i in range(60)]
    noisy = [(100 + i, f"noisy ### words $$$ number {i} ### make *** up %%% a bad &&& text", 0) for i in range(60)]
    rules = quality_rules.learn_rules(spark.createDataFrame(clean + noisy, "doc_id long, text string, quality int"))
    kept = quality_rules.judge_documents(spark.createDataFrame(clean + noisy, "doc_id long, text string, quality int"), rules).where("kept")
    assert {r.row.doc_id for r in kept.collect()} == {i for i, *_ in clean}


def test_targets_are_shared_by_weight_and_capped(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert found["a"] == 30 and found["b"] == pytest.approx(970 * 2 / 3) and found[None] == pytest.approx(970 / 3)


def test_mix_meets_targets_and_repeats_whole_documents(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "big" if i % 3 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r.source: r for r in source_mix.plan_mix(source_mix.sized_documents(table)).collect()}
    taken = {"big": 0, None: 0}
    for r in source_mix.mix_documents(table).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - plan[s].target) <= 7 for s in taken)


def test_counts_equal_the_tokenizer(docs):
    tokenizer = _tokenizer("word_bpe_49k.json")
    for r in token_counts.count_tokens(docs, token_counts.read_tokenizer("word_bpe_49k.json")).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_token_files_round_trip(spark, docs):
    tokenizer, start = _tokenizer("byte_bpe_50k.json"), 0
    for r in sorted(token_files.token_file_index(spark, docs).collect()):
        ids = [*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_reordered_benchmark_passages_are_found(spark, docs):
    item = "the quick brown fox jumps over the lazy dog and runs far away home"
    words = item.split()
    more = [(50, "He said: " + " ".join(words[7:]).upper() + " then " + " ".join(words[:7])), (51, "the quick brown fox is here"), (52, None)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in decontaminate.contaminated_documents(table, items).collect()}
    assert found == {(9, 7): 1.0, (50, 7): 1.0}


def test_languages_without_letters_or_training(spark, docs):
    found = language_id.predict_languages(docs, *language_id.learn_languages(docs.selectExpr("text", "cast(null as string) lang")))
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}


def test_held_out_languages_are_recognised(spark, data_root):
    table = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    found = language_id.document_languages(spark, str(data_root / "sf0.01")).where("held_out").join(table, "doc_id")
    right, total = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right >= 0.97 * total


def test_url_rules_and_classifier(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.com/en/x?q", "http://example.com/en/", "http://a.net/fr/1", "http://a.net", "https://casino-slots.example.org/", "https://village-library.example.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge_urls(pages, url_filter.URL_RULES, url_filter.train_url_classifier(url_filter.labelled_urls()))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[3][2:] == ("example.com/en/", "block") and found[4][2:] == ("net/fr/", "block") and found[5][2] is None
    assert found[6][3] == "block" and found[7][3] == "allow"
