"""Mixing sources to target weights.

Each source gets a budget of words. Its documents are put in a random order
that depends on the document alone, so that reruns agree, and are taken in
that order until the budget is spent. A budget above the source's size repeats
the source in whole epochs first.

The order of a source is cut into key ranges, and words are summed per range
and then within each range, so a source that holds most of the corpus is
spread over many tasks. What remains is one row per source: how many epochs to
take, the key where the last, partial epoch ends, and the share that it takes
of that key's rows, of which there are several only if a document repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.storing import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
RANGE_BITS = 12


def n_words(text: Column) -> Column:
    """Words of a text; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_key(id_col: str, text_col: str) -> Column:
    """The place of a document in its source's random order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col), F.col(text_col)), 1)


def row_spread() -> Column:
    """A number from 0 to 1 for each row, spread evenly over the rows of any one document."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 31) - 1))
    return F.pmod(row * F.lit(2654435769), F.lit(1 << 32)) / F.lit(float(1 << 32))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Together
    they share the words of all sources; no target exceeds ``max_epochs`` times
    its source, and what a source cannot use goes to the others by weight.

    With sources ordered by cap over weight, the first ones reach their caps
    and all others get their weight times one common level.
    """
    in_turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (in_turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spare = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = capped.withColumn("level", spare / F.sum("weight").over(onward))
    reached = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    common = F.coalesce(F.max(reached).over(everything), F.lit(0.0))
    target = F.least("cap", common * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``epochs``, the ``cut`` of the last one and its ``share``.

    ``sized`` has a row per document with ``source``, ``size`` and ``key``.
    Documents before ``cut`` appear once more than ``epochs``, and so does a
    ``share`` of the rows at ``cut``. The cut is the document border nearest to
    the budget.
    """
    ranged = sized.withColumn("part", F.shiftrightunsigned("key", 63 - RANGE_BITS))
    parts = ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    totals = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", whole.cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = stored(targets, "mix-targets")

    # Only the range in which a source's budget ends needs its documents in order.
    budget_ends = (F.col("part_start") < F.col("rest")) & (F.col("part_start") + F.col("part_size") >= F.col("rest"))
    ends = parts.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
    ends = ends.where(budget_ends & (F.col("part_size") > 0)).select("of", F.col("part").alias("end_part"), "part_start", "rest")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    last = ranged.join(stored(ends, "mix-ends"), same_source & (F.col("part") == F.col("end_part")))
    keys = last.groupBy("of", "end_part", "part_start", "rest", "key").agg(F.max("size").alias("size"), F.count("*").alias("rows"))
    before = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum(F.col("size") * F.col("rows")).over(before), F.lit(0))
    fitting = F.when(F.col("size") > 0, F.ceil((F.col("rest") - F.col("start")) / F.col("size") - 0.5)).otherwise(F.col("rows"))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), fitting / F.col("rows")))
    shared = keys.withColumn("start", start).withColumn("share", F.when(F.col("start") < F.col("rest"), share).otherwise(0.0))
    last_taken = F.max(F.when(F.col("share") > 0, F.struct("key", "share")))
    lowest = F.struct((F.shiftleft(F.min("end_part"), 63 - RANGE_BITS) - 1).alias("key"), F.lit(1.0).alias("share"))
    cuts = shared.groupBy("of").agg(F.coalesce(last_taken, lowest).alias("end"))
    columns = ["source", "source_size", "target", "epochs", F.col("end.key").alias("cut"), "end.share"]
    plan = targets.join(cuts, same_source, "left").select(*columns)
    return stored(plan, "mix-plan")


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix needs of each document: id, ``source``, ``size`` in words, ``key`` and ``spread``."""
    key = mix_key(id_col, text_col).alias("key")
    sized = docs.select(id_col, F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"), key, row_spread().alias("spread"))
    return stored(sized, "mix-sizes")


def copies_taken(rows: DataFrame, plan: DataFrame, source: Column, key: Column, spread: Column) -> DataFrame:
    """``rows`` with a struct column ``mix``: the source's plan and the document's number of ``copies``."""
    plan = plan.select(F.struct("*").alias("mix"))
    taken = (key < F.col("mix.cut")) | ((key == F.col("mix.cut")) & (spread < F.col("mix.share")))
    extra = F.coalesce(taken, F.lit(False)).cast("int")
    joined = rows.join(plan, source.eqNullSafe(F.col("mix.source")))
    return joined.withColumn("mix", F.col("mix").withField("copies", F.col("mix.epochs") + extra))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, other columns unchanged.

    Documents without words follow their source's epochs. An empty table gives
    an empty mix. Of rows that repeat both id and text, the last epoch may take a part.
    """
    plan = plan_mix(sized_documents(docs))
    rows = docs.select(F.struct("*").alias("row"), row_spread().alias("spread"))
    mixed = copies_taken(rows, plan, F.col("row.source"), mix_key("row.doc_id", "row.text"), F.col("spread"))
    repeated = F.explode(F.array_repeat(F.col("row"), F.col("mix.copies"))).alias("row")
    return mixed.select(repeated).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    sized = sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    mixed = copies_taken(sized, plan_mix(sized), F.col("source"), F.col("key"), F.col("spread"))
    taken = (F.col("size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", taken, F.col("mix.copies").alias("copies"))
