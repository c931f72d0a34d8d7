"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkflow.llm.columns import free_name
from inkflow.llm.ranking import spread_ranks
from inkflow.session import materialize

#: Relative weights, given to the sources in turn.
WEIGHTS = (5, 2, 1)

#: A document with more than this share of its source's words is taken in whole copies first.
LARGE = 0.02

#: No document is taken more often than this.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source (``source``, ``source_size``) the words to take from it, ``target``.

    The words of all sources are shared by weight. A target stops at ``most`` times its source's size and
    the rest is shared again. With sources in ascending order of (limit / weight) those that reach their
    limit come first, so the final share of a unit of weight follows from running sums.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    unit = (F.sum("source_size").over(everything) - before) / left
    shared = limits.withColumn("unit", unit).withColumn(
        "unit", F.min(F.when(F.col("unit") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "unit")))
        .over(everything)["unit"])
    return shared.select("source", "source_size", F.least("limit", F.col("unit") * F.col("weight")).alias("target"))


def _whole_copies(most: int) -> Column:
    """Copies of a source's large documents, largest first: each takes the rounded share of what is left to take.

    An array of (doc_id, size, copies), with the words that are then left to take and to take them from.
    """
    start = F.struct(F.col("target").alias("left"), F.col("source_size").alias("words"),
                     F.array().cast("array<struct<doc_id: bigint, size: bigint, copies: int>>").alias("taken"))

    def take(state: Column, document: Column) -> Column:
        share = F.when(state["words"] > 0, state["left"] / state["words"]).otherwise(0.0)
        copies = F.greatest(F.lit(0), F.least(F.lit(most), F.round(share).cast("int")))
        return F.struct(
            (state["left"] - copies * document["size"]).alias("left"), (state["words"] - document["size"]).alias("words"),
            F.concat(state["taken"], F.array(F.struct(
                document["doc_id"].alias("doc_id"), document["size"].alias("size"), copies.alias("copies")))).alias("taken"))

    return F.aggregate("large", start, take)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 9) -> DataFrame:
    """How often the mix takes each document, so that each source yields its target number of words.

    Within a source every document is expected equally often. The expected copies are summed along the
    documents in order of size, one random offset per source is added, and a document is taken once for
    each whole number that the sum passes at it. A document that holds over ``LARGE`` of its source's
    words would take the source far from its target; these few take whole copies first, and the others make
    up the difference. The offsets depend on ``seed`` and the source only, so a rerun takes the same.

    Returns doc_id, size (words), source_size, target and copies for each row. Null and empty texts have
    size 0; a null source counts as one source, after all others. Other columns are ignored.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), word_count(F.col("text")).alias("size"), named.alias("name")), "sizes")
    sizes = rows.groupBy("name").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("source", F.when(F.col("name") != "", F.expr("substring(name, 2)")))
    targets = source_targets(sizes, weights, most).withColumn("name", named).drop("source")
    # Fewer than 1 / LARGE documents of a source are large, so its array stays short.
    large = F.col("size") > F.col("source_size") * LARGE
    # Stored, so that a source with very many documents may be spread over tasks in each of the following steps.
    sized = materialize(rows.join(targets, "name"), "sized")
    first = sized.where(large).groupBy("name").agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("large"))
    plans = materialize(
        targets.join(first, "name", "left").withColumn("large", F.coalesce("large", F.array().cast("array<struct<size: bigint, doc_id: bigint>>")))
        .withColumn("plan", _whole_copies(most)).select("name", "source_size", "target", "plan.*"), "source-plans")
    whole = plans.select("source_size", "target", F.inline("taken")).select("doc_id", "size", "source_size", "target", "copies")

    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    expected = F.when(F.col("words") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.col("left") / F.col("words")))).otherwise(0.0)
    passed = F.floor(F.col("offset") + F.col("expected") * (F.col("rank") + 1)) - F.floor(F.col("offset") + F.col("expected") * F.col("rank"))
    ranked = spread_ranks(sized.where(~large).select("name", "size", "doc_id"), "name", "size", "doc_id").join(plans.drop("taken"), "name")
    return whole.unionByName(ranked.withColumns({"offset": offset, "expected": expected}).select(
        "doc_id", "size", "source_size", "target", F.least(passed, F.lit(most)).cast("int").alias("copies")))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 9) -> DataFrame:
    """The rows of ``documents`` that the mix takes, each as often as it is taken.

    Rows that share a doc_id are taken equally often.
    """
    key, copies = free_name(documents, "mixed_id"), free_name(documents, "mixed_copies")
    taken = mix_sources(documents, weights, most, seed).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    joined = documents.join(taken.where(F.col(copies) > 0), F.col("doc_id").eqNullSafe(F.col(key)))
    return joined.withColumn(key, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(key, copies)
