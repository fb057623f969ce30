"""Probabilities from scores: the rising function of the score that fits the outcomes best.

Neighbouring scores are pooled until the share of positives rises from block to block. Pooling parts
of the score range first and what is left of them afterwards gives the same blocks. So every task
pools one range of scores, and only the ranges' few blocks of a group come together in one task:
shares that rise from block to block leave at most about the 2/3 power of the rows as blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators import ranks

#: Blocks that leave a task at a time.
BATCH = 10_000


def is_finite(score: str):
    return F.abs(score) < F.lit(float("inf"))


def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks (group..., low, p, n) with rising shares p / n, from rows of that form in order."""
    group, blocks, schema = None, [], None

    def out() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(blocks), BATCH):
            columns = zip(*[(*group, *b) for b in blocks[i : i + BATCH]])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for *key, low, p, n in zip(*[c.to_pylist() for c in batch.columns]):
            if key != group:
                yield from out()
                group, blocks = key, []
            while blocks and blocks[-1][1] * n >= p * blocks[-1][2]:
                low, more_p, more_n = blocks.pop()
                p, n = p + more_p, n + more_n
            blocks.append((low, p, n))
    yield from out()


def fit_calibration(scored: DataFrame, groups: Sequence[str], positive: str) -> DataFrame:
    """Blocks of each group: number from 1, low (their least score) and probability.

    ``scored`` has the groups, label and score; rows without a finite score don't count.
    """
    g = list(groups)
    counts = scored.filter(is_finite("score")).groupBy(*g, F.col("score").alias("low")).agg(
        F.count_if(F.col("label") == positive).alias("p"), F.count("*").alias("n"))
    # one range of scores may hold a part of several groups, and a group may span many ranges
    parts = counts.repartitionByRange(*g, "low").sortWithinPartitions(*g, "low").mapInArrow(pooled, counts.schema)
    blocks = parts.repartition(*g).sortWithinPartitions(*g, "low").mapInArrow(pooled, counts.schema)
    number = F.row_number().over(Window.partitionBy(*g).orderBy("low"))
    return blocks.select(*g, number.alias("number"), "low", (F.col("p") / F.col("n")).alias("probability"))


def calibrated(rows: DataFrame, blocks: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add ``probability``: that of the last block that begins at or below the row's score.

    Lower scores than any block's take the first block. Scores that are null or not finite, and
    groups without blocks, get null. How many blocks begin below a score comes from running counts
    over score ranges, so no group is sorted in one task.
    """
    g = list(groups)
    starts = blocks.select(*g, F.col("low").alias("score"), F.lit(1).alias("starts"))
    scores = rows.filter(is_finite("score")).select(*g, "score").distinct().join(starts, [*g, "score"], "left").fillna(0, ["starts"])
    placed = ranks.counts_below(scores, g, "score", ["starts"]).withColumn("number", F.greatest(F.col("starts_below") + F.col("starts"), F.lit(1)))
    found = placed.join(blocks, [*g, "number"]).select(*g, "score", "probability")
    return rows.join(found, [*g, "score"], "left").select(*rows.columns, "probability")
