"""Corpus operators and pipeline stages on empty tables, nulls in every column, repeated rows, very long texts and clashing column names.

All rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketflow.llm import (
    language_id,
    source_mix,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which river flows past the old mill before it meets the sea near the northern harbour town"
PLAIN = "some quiet words about gardens and rivers that nobody else has written down in quite this order today"
LONG = " ".join(f"word{i}" for i in range(300_000))
ONE_WORD = "x" * 3_000_000
ROWS = [
    (None, None, None, None, None),
    (None, PLAIN, None, None, None),
    (1, None, "en", "web", None),
    (2, "", "en", "web", 0),
    (3, PLAIN, "en", None, 5),
    (3, PLAIN, "en", None, 5),
    (4, f"{PLAIN} {ITEM}", "en", "web", 6),
    (5, LONG, "en", "books", 7),
    (6, ONE_WORD, None, "books", 8),
    (7, "Released under the MIT License.\n" * 2, "en", "code", 9),
]
#: Names that the operators use for columns of their own.
CLASHING = """row words windows ordered repeated lines joined n_words kept rule base_failed bad key size part mix copies epochs cut
id print component_id root a b seed text_key at words_from shard offset n_tokens ids start n_bytes passage_id passages coverage item_id
entry line paragraph grams features label chances family probability score lang_pred of middle""".split()


@pytest.fixture(scope="module")
def tables(spark):
    """The same odd rows plain, with columns that clash, and no rows at all."""
    odd = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    return {
        "plain": odd,
        "clashing": odd.select("*", *(F.lit("clash").alias(name) for name in CLASHING)),
        "empty": odd.where("false"),
    }


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, ITEM, "x"), (1, ITEM, "x"), (None, None, None), (2, "", "x"), (3, "too short", "x")]
    return spark.createDataFrame(rows, "item_id long, text string, seeds string")


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(3, 1, 0, "x"), (3, 1, 0, "x"), (4, 0, None, "x"), (None, 0, 0, None), (2, None, None, None), (99, 0, 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int, text string")


def _mix(docs):
    sized = source_mix.sized_documents(docs)
    return source_mix.copies_taken(sized, source_mix.plan_mix(sized), F.col("source"), F.col("key"), F.col("spread")).select("doc_id", "size", "mix.copies")


def _languages(docs):
    return language_id.predict_languages(docs, *language_id.learn_languages(docs))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pages_on_odd_rows(spark):
    rows = [(None, None), (1, None), (1, "http://Example.com"), (1, "http://Example.com"), (2, "://"), (3, "http://a.net/" + "x" * 1_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumns({n: F.lit("clash") for n in ("host", "path", "full", "score")})
    weights = url_filter.train_url_classifier(url_filter.labelled_urls())
    judged = url_filter.judge_urls(pages, url_filter.URL_RULES, weights)
    found = [tuple(r)[:4] for r in judged.collect()]
    assert sorted((r[0] for r in found), key=repr) == sorted((r[0] for r in rows), key=repr)
    assert found.count((1, "example.com", "", None)) == 2
    assert url_filter.judge_urls(pages.where("false"), url_filter.URL_RULES, weights).count() == 0


@pytest.fixture(scope="module")
def folder(spark, scratch, items, labels):
    path = f"{scratch}/odd-corpus"
    items.write.parquet(f"{path}/benchmark.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("kind", ["plain", "clashing", "empty"])
@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, tables, folder, name, stage, kind):
    docs = tables[kind]
    result = stage(spark, docs, folder)
    ids = sorted((r.doc_id for r in result.select("doc_id").collect()), key=repr)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == docs.columns
    if kind == "empty":
        assert ids == []
    elif name == "quality rules":
        assert ids == [3, 3, 4, 5, None]
    elif name == "SimHash near-dedup":
        assert ids == [1, 3, 4, 5, 6, 7]
    elif name == "benchmark decontamination":
        assert ids == [1, 2, 3, 3, 5, 6, 7, None, None]
    elif name == "token files":
        assert len(ids) == len(ROWS)


def test_whole_pipeline(spark, scratch, folder):
    good = [(100 + i, f"{PLAIN} and number {i} {' '.join(f'w{i}x{k}' for k in range(40))}", "en", f"s{i % 2}", 1) for i in range(20)]
    copies = [(200 + i, good[0][1], "en", "s0", 1) for i in range(30)]
    spark.createDataFrame([*ROWS, *good, *copies], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids and ids.isdisjoint({1, 2, 4, 6, 7, *range(200, 230)})
