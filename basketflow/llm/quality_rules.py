"""Quality rules learned from labelled documents.

``document_statistics`` measures whole texts with native Spark expressions.
``learn_rules`` grows an ordered list of rejection rules by sequential
covering: each rule is a conjunction of thresholds on those statistics, grown
on two thirds of the labelled documents for information gain and pruned on the
rest. Rules that would reject good documents are not accepted. ``rule_column``
turns the list into one conditional expression.

A word is a run of characters other than the six ASCII white-space characters.
A null text has no words, lines or symbols.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.storing import stored

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Size-free measures on which rules set thresholds.
RULE_STATISTICS = {
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
}

SAMPLE_ROWS = 20_000
THRESHOLDS = 32
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
NEARLY = 0.99


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _count_of(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct column ``row`` beside the statistics of each text."""
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    rows = docs.select(F.struct("*").alias("row"))
    words = rows.select("row", F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"))
    window_hash = ", ".join(["w", *(f"get(words, i + {k})" for k in range(1, WINDOW))])
    windows = words.withColumn("windows", F.expr(f"transform(words, (w, i) -> xxhash64({window_hash}))"))
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.expr("sort_array(transform(windows, (h, i) -> struct(h, i)))")
    ordered = windows.select("row", "words", F.when(some_repeat, in_order).alias("ordered"))
    repeated = ordered.withColumn(
        "repeated",
        F.expr(
            "sort_array(transform(filter(ordered, (x, k) -> get(ordered, k - 1).h = x.h or get(ordered, k + 1).h = x.h), x -> x.i))"
        ),
    )
    covered = f"transform(repeated, (p, k) -> least({WINDOW}, coalesce(get(repeated, k + 1) - p, {WINDOW})))"
    n_repeat_words = F.expr(f"coalesce(aggregate({covered}, 0L, (a, x) -> a + x), 0L)")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counted = repeated.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        n_repeat_words.alias("n_repeat_words"),
        lines.alias("lines"),
        F.array_join("words", "").alias("joined"),
    )
    joined = F.col("joined")
    return counted.select(
        "row",
        "n_words",
        "n_distinct_words",
        "n_repeat_words",
        F.length(joined).cast("long").alias("word_chars"),
        _count_of(joined, SYMBOLS).alias("n_symbols"),
        _count_of(joined, "[!?;:=+_~^]").alias("n_marks"),
        _count_of(joined, "[0-9]").alias("n_digits"),
        _count_of(joined, "[A-Z]").alias("n_upper"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )


def base_failed() -> Column:
    """Whether a text has too few words or repeats too much of itself, whatever the rules say.

    The partition id, always true here, keeps Spark from moving a filter on the
    verdict below the statistics, where it would split the text for every word.
    """
    too_repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    return ((F.col("n_words") < MIN_WORDS) | too_repetitive) & (F.spark_partition_id() >= 0)


def with_rule_statistics(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.expr(sql).cast("double") for name, sql in RULE_STATISTICS.items()})


def rule_column(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a document, from 1; null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {i}" for i, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents with a quality label, at most ``rows`` of them, chosen by a hash of the id."""
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "labelled")
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id")
    return labelled.select("doc_id", "text", "quality")


def learn_rules(sample: DataFrame) -> list[Rule]:
    """Rules that reject documents with quality 0, learned from ``doc_id``, ``text`` and ``quality`` rows.

    Each step counts good and bad documents per statistic and threshold in one
    Spark aggregation; only those counts reach the driver. Without labelled
    documents of both kinds there are no rules.
    """
    names = list(RULE_STATISTICS)
    measured = with_rule_statistics(document_statistics(sample)).withColumn("failed", base_failed())
    pruning = F.pmod(F.xxhash64(F.lit("prune"), "row.doc_id"), F.lit(3)) == 0
    bad = F.col("row.quality") == 0
    table = stored(measured.select("failed", *names, bad.alias("bad"), pruning.alias("pruning")), "rule-sample")
    table = table.where("not failed").drop("failed")
    quantiles = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    spread = table.select(*(F.percentile_approx(n, [0.0, *quantiles, 1.0], 10_000).alias(n) for n in names)).first()
    if spread[0] is None:
        return []
    thresholds = {n: _thresholds(spread[n]) for n in names}

    def place(name: str) -> Column:
        above = [F.when(F.col(name) > t, 1).otherwise(0) for t in thresholds[name]]
        return sum(above[1:], above[0])

    binned = stored(table.select("*", F.array(*(F.struct(F.lit(n).alias("name"), place(n).alias("bin")) for n in names)).alias("bins")), "rule-bins")
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = binned.where(rule_column(rules).isNull())
        rule = _prune(left.where("pruning"), _grow(left.where("not pruning"), thresholds))
        if not rule:
            break
        rules.append(rule)
    return rules


def _thresholds(spread: list[float]) -> list[float]:
    """Quantiles of a statistic, and as many even steps over its range."""
    low, high = spread[0], spread[-1]
    steps = [low + (high - low) * i / THRESHOLDS for i in range(1, THRESHOLDS)]
    return sorted({*map(float, spread[:-1]), *steps})


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        covered = rows.where(" AND ".join(c.sql() for c in rule)) if rule else rows
        counts = covered.select("bad", F.explode("bins").alias("b")).groupBy("b.name", "b.bin")
        found = counts.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        best, gain = _best_condition(found, thresholds)
        if best is None or gain <= 1e-9:
            break
        rule.append(best)
    return tuple(rule)


def _best_condition(found: list, thresholds: dict[str, list[float]]) -> tuple[Condition | None, float]:
    """The threshold with the highest information gain for rejecting bad documents.

    Neighbouring thresholds with nearly the same gain are equally good; of
    those, the middle one keeps most distance from both kinds of documents.
    """
    best, most = None, 0.0
    for name, cuts in thresholds.items():
        bins = {row["bin"]: (row["bad"], row["good"]) for row in found if row["name"] == name}
        all_bad, all_good = (sum(b[k] for b in bins.values()) for k in (0, 1))
        if not all_bad or not all_good:
            continue
        before = math.log2(all_bad / (all_bad + all_good))
        gains: dict[bool, list[float]] = {False: [], True: []}
        low_bad = low_good = 0
        for i in range(len(cuts)):
            low_bad, low_good = low_bad + bins.get(i, (0, 0))[0], low_good + bins.get(i, (0, 0))[1]
            for above, bad, good in ((False, low_bad, low_good), (True, all_bad - low_bad, all_good - low_good)):
                gains[above].append(bad * (math.log2(bad / (bad + good)) - before) if bad else 0.0)
        for above, values in gains.items():
            if max(values, default=0.0) > most:
                most = max(values)
                first = last = values.index(most)
                while last + 1 < len(cuts) and values[last + 1] >= NEARLY * most:
                    last += 1
                while first > 0 and values[first - 1] >= NEARLY * most:
                    first -= 1
                middle = (cuts[first] + cuts[last]) / 2
                best = Condition(name, above, min(cuts[first : last + 1], key=lambda cut: abs(cut - middle)))
    return best, most


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The start of ``rule`` that does best on unseen documents, or nothing if it is not precise enough."""
    if not rule:
        return ()
    starts = [rule[: i + 1] for i in range(len(rule))]
    counts = []
    for start in starts:
        met = F.expr(" AND ".join(c.sql() for c in start))
        counts += [F.count_if(met & F.col("bad")), F.count_if(met & ~F.col("bad"))]
    found = list(rows.select(*counts).first())
    scored = [((bad - good) / max(bad + good, 1), bad, good, start) for bad, good, start in zip(found[::2], found[1::2], starts)]
    _, bad, good, start = max(scored, key=lambda s: (s[0], -len(s[3])))
    return start if bad and bad / (bad + good) >= MIN_PRECISION else ()


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics of each document as columns beside ``row``, with ``base_failed``, ``rule`` and ``kept``."""
    measured = with_rule_statistics(document_statistics(docs)).withColumn("base_failed", base_failed())
    judged = measured.withColumn("rule", F.when(~F.col("base_failed"), rule_column(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that neither the base limits nor the learned rules reject."""
    return judge_documents(docs, learn_rules(labelled_sample(docs, labels))).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with the rule that rejected it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rules = learn_rules(labelled_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_documents(docs, rules).select("row.doc_id", *counts, "base_failed", "kept", "rule")
