"""Documents that share an id, repeated rows and close fingerprints. All texts are made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketflow.llm import decontaminate, source_mix
from basketflow.llm.identity import document_key, flagged_documents, one_of_each, without_documents
from basketflow.llm.storing import stored

WORDS = [f"word{i}" for i in range(400)]
ITEM = "which river flows past the old mill before it meets the sea near the northern harbour town"


def _text(seed):
    return " ".join(random.Random(seed).choices(WORDS, k=60))


@pytest.fixture(scope="module")
def shared_ids(spark):
    a, b, leak = _text(1), _text(2), f"{_text(3)} {ITEM}"
    rows = [(3, b), (5, b), (5, a), (9, a), (9, a), (None, a), (None, b), (7, _text(4)), (7, _text(4)), (8, leak), (8, _text(5)), (None, leak)]
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, key long").repartition(4)


def test_only_the_text_with_the_item_goes(spark, shared_ids):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in decontaminate.without_benchmark_items(shared_ids, items).collect())
    assert kept == Counter((r.doc_id, r.text) for r in shared_ids.collect() if ITEM not in r.text)


def test_the_mix_cuts_within_repeated_rows(spark):
    rows = [(1, "same words in every row", "a")] * 4000 + [(i, "other words here", "a") for i in range(2, 4000)] + [(i, "one two", "b") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    plan = {r.source: r for r in source_mix.plan_mix(source_mix.sized_documents(docs)).collect()}
    taken = source_mix.mix_documents(docs).groupBy("source").agg(F.sum(source_mix.n_words(F.col("text"))).alias("words")).collect()
    assert all(abs(r.words - plan[r.source].target) <= 0.01 * plan[r.source].target for r in taken)


def test_the_plan_matches_a_plain_walk(spark):
    source = random.Random(8)
    rows = [(i, " ".join(["w"] * source.randrange(12)), source.choice(["a", "b", "c", None])) for i in range(2500)]
    sized = source_mix.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = {r.source: r for r in source_mix.plan_mix(sized).collect()}
    found = source_mix.copies_taken(sized, source_mix.plan_mix(sized), F.col("source"), F.col("key"), F.col("spread"))
    copies = {r.doc_id: r.copies for r in found.select("doc_id", "mix.copies").collect()}
    for name, own in plan.items():
        left = own.target - own.epochs * own.source_size
        for r in sorted((r for r in sized.collect() if r.source == name), key=lambda r: r.key):
            expected = own.epochs + (left > r.size / 2)
            assert copies[r.doc_id] == expected or r.size == 0
            left -= r.size


def test_texts_that_stay_are_not_shuffled(spark):
    """Documents are removed by their keys; only texts that may have to go are sent to them. The texts are made up."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    docs = stored(docs, "made-up-documents")
    gone = stored(docs.where("doc_id % 10 = 0").select(document_key().alias("key")), "made-up-keys")
    assert sorted(r.doc_id for r in without_documents(docs, gone).collect()) == [i for i in range(4000) if i % 10]
    twice = docs.unionByName(docs)
    assert sorted(r.doc_id for r in one_of_each(twice, gone).collect()) == list(range(0, 4000, 10))
    surely, possible = flagged_documents(docs, gone)
    assert surely.count() > 3500 and possible.count() >= 400
    plan = surely._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
