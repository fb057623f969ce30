"""Mixing document sources to target weights by Pareto order sampling.

A source's target says how many words the mix takes from it. Every document first gets the whole
copies that are certain (target divided by size, rounded down). The rest of the target is a sample
of documents: each gets an inclusion probability that grows with the number of digits of its size,
and documents are ranked by the odds of a random number divided by the odds of inclusion. The
lowest ranks are taken until the target is reached, which fixes the sample's size in words.

Only the slice of ranks that holds a source's cut is ever sorted, so a source that holds a third
of all documents is no heavier for one task than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm import tables

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 42
#: Slices of the rank scale; the cut lies in one of them.
SLICES = 1 << 16


def word_count(text: str | Column) -> Column:
    """Maximal runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words to take from each source.

    Sources sorted by name (null last) weigh as ``weights`` says, repeating. They share ``share``
    times all words by weight; a source stops at MOST_COPIES times its size and the others share
    what it leaves. A source reaches that limit earlier the smaller its size is for its weight, so
    one pass over the sources in that order settles all targets.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("digits")).alias("size_digits"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * MOST_COPIES)
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.when(F.col("left") / F.col("sharing") < F.col("fill"), F.col("left") / F.col("sharing")))
        .withColumn("level", F.first("level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0)))
        .select("source", "source_size", "size_digits",
                F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")), F.col("most").cast("double")).alias("target"))
    )


#: Columns that ``with_copies`` adds.
ADDED = ("size", "source_size", "target", "copies")


def _ranked(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Documents with their source's figures, certain copies and rank between 0 and 1."""
    ratio = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    random = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    include = F.least(F.try_divide(F.col("part") * F.col("digits") * F.col("source_size"), F.col("size_digits").cast("double")), F.lit(1 - 1e-9))
    s = sources.withColumnRenamed("source", "_source")
    return (
        docs.join(s, docs["source"].eqNullSafe(s["_source"])).drop("_source")
        .withColumn("whole", F.floor(ratio))
        .withColumn("part", ratio - F.col("whole"))
        .withColumn("odds", F.try_divide(random / (1 - random) * (1 - include), include))
        .withColumn("rank", F.coalesce(F.col("odds") / (1 + F.col("odds")), F.lit(1.0)))
    )


def _cuts(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """The last rank taken in each source, and the document that best closes what is missing."""
    ranked = _ranked(sized, sources, seed).filter((F.col("part") > 0) & (F.col("size") > 0)).select(
        "source", "doc_id", "size", "rank", (F.col("part") * F.col("source_size")).alias("wanted"),
        F.least(F.floor(F.col("rank") * SLICES), F.lit(SLICES - 1)).alias("slice"))
    running = Window.partitionBy("source").orderBy("slice")
    cut_slice = (
        ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("wanted").alias("wanted"))
        .withColumn("until", F.sum("words").over(running))
        .filter(F.col("until") >= F.col("wanted"))
        .groupBy("source").agg(F.min_by(F.struct("slice", (F.col("until") - F.col("words")).alias("before")), "slice").alias("cut"))
        .select(F.col("source").alias("_source"), "cut.*").withColumnRenamed("slice", "cut_slice")
    )
    same = ranked["source"].eqNullSafe(cut_slice["_source"])
    inside = ranked.join(cut_slice, same & (F.col("slice") == F.col("cut_slice"))).withColumn(
        "until", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
    last = inside.groupBy("_source", "cut_slice").agg(
        F.max(F.when(F.col("until") <= F.col("wanted"), F.struct("rank", "doc_id"))).alias("last"),
        F.coalesce(F.max(F.when(F.col("until") <= F.col("wanted"), F.col("until"))), F.min("before")).alias("taken"))
    last = last.withColumn("last", F.coalesce("last", F.struct((F.col("cut_slice") / SLICES - 1e-12).alias("rank"), F.lit(None).cast("long").alias("doc_id"))))
    missing = F.col("wanted") - F.col("taken")
    off = F.abs(F.col("size") - missing)
    closing = ranked.join(last, ranked["source"].eqNullSafe(last["_source"])).filter(
        (F.struct("rank", "doc_id") > F.col("last")) & (off < missing)
    ).groupBy("_source").agg(F.min(F.struct(off.alias("off"), F.col("rank"), F.col("doc_id"))).alias("best"))
    closing = closing.select(F.col("_source").alias("_closing_source"), F.col("best.doc_id").alias("closing_id"))
    return last.join(closing, last["_source"].eqNullSafe(closing["_closing_source"]), "left").select(
        F.col("_source").alias("_cut_source"), "last", "closing_id")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """Documents with size, source_size, target (of the source) and copies (how often the mix has it).

    The choice depends on doc_id, size and seed alone, so reruns agree. Null and empty texts have
    size 0 and get no sampled copy. A null source is a source of its own. Equal ranks go by doc_id;
    rows that repeat an id are chosen alike. An empty table gives no rows. Other columns stay;
    those named like the added ones are replaced.
    """
    # an id that is null draws its number like any other
    others = {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source", *ADDED)}
    given = docs.select("doc_id", "text", "source", *[docs[f"`{c}`"].alias(name) for c, name in others.items()])
    sized = given.withColumn("size", word_count("text")).withColumn("digits", F.length(F.bin(F.col("size"))).cast("long"))
    narrow = tables.written(sized.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "size", "digits"), "sizes")
    sources = tables.written(source_targets(narrow, weights, share).coalesce(1), "targets")
    cuts = tables.written(_cuts(narrow, sources, seed).coalesce(1), "cuts")
    ranked = _ranked(sized, sources, seed)
    sampled = (F.col("size") > 0) & ((F.struct("rank", F.col("doc_id").cast("long").alias("doc_id")) <= F.col("last")) | F.col("doc_id").eqNullSafe(F.col("closing_id")) & F.col("closing_id").isNotNull())
    return (
        ranked.join(cuts, ranked["source"].eqNullSafe(cuts["_cut_source"]), "left")
        .withColumn("copies", (F.col("whole") + F.coalesce((sampled & (F.col("part") > 0)).cast("long"), F.lit(0))).cast("long"))
        .select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns if c not in ADDED], *ADDED)
    )


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """The mix itself: documents repeated as often as it takes them, columns unchanged.

    Odd rows count as in ``with_copies``: a text without words is taken only in whole copies, which
    its source's target asks for.
    """
    chosen = with_copies(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), weights, share, seed)
    return chosen.filter("copies > 0").select(F.explode(F.array_repeat("_row", F.col("copies").cast("int"))).alias("_row")).select("_row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the documents table."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text", "source")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
