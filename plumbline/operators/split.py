"""Exact, seeded, stratified train/test split.

Sizes follow the largest-remainder rule: with ``n`` rows, ``n_test = ceil(test_share * n)``;
class ``c`` gets ``floor(n_c * n_train / n)`` train rows and leftover train places go to the
largest fractional remainders (ties to the smaller label).

Membership: rows of a class are ordered by ``md5('<seed>:<key>')`` then key, and the first
``quota`` rows are train. The order depends only on the seed and the key, so the same input
gives the same assignment under any partitioning or file order.

Scale: a window over each whole class would run in one task per class. Instead a hex prefix
of the hash cuts each class into 16**k buckets, with k chosen from the row count so that a
bucket holds about a million rows at most (k from 1 to 5). A per-(class, bucket) count table
tells which buckets lie wholly inside or outside the quota, and only the one bucket per class
that holds the cut is ranked with a window, on a projection of key, class and hash. The
count table and the cut assignment are broadcast while small (checked against their largest
or expected size) and joined with a shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
MAX_PREFIX_HEX = 5  # at most 16**5 = 1,048,576 buckets per class
BROADCAST_BUCKET_ROWS = 2_000_000  # largest count table that is broadcast


class SplitError(ValueError):
    pass


def split_quotas(class_counts: dict[str, int], test_share: float) -> dict[str, int]:
    """Train rows per class by the largest-remainder rule."""
    import math

    n = sum(class_counts.values())
    if n == 0:
        return {}
    for label, n_c in class_counts.items():
        if n_c < 2:
            raise SplitError(f"class {label!r} has {n_c} row; stratified splitting needs at least 2")
    # ceil computed on exact decimals so that 0.2 * 10 is 2, not 2.0000000000000004
    from decimal import Decimal

    n_test = math.ceil(Decimal(str(test_share)) * n)
    n_train = n - n_test
    base = {c: (n_c * n_train) // n for c, n_c in class_counts.items()}
    remainder = {c: (n_c * n_train) % n for c, n_c in class_counts.items()}
    left = n_train - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:left]:
        base[c] += 1
    return base


def prefix_length(n_rows: int) -> int:
    """Hex digits of the hash prefix: the fewest (at least 1) giving buckets of at most
    about ``ROWS_PER_BUCKET`` rows, capped at ``MAX_PREFIX_HEX``."""
    k = 1
    while k < MAX_PREFIX_HEX and n_rows / 16**k > ROWS_PER_BUCKET:
        k += 1
    return k


def split_hash(key_col: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))


def stratified_split(
    df: DataFrame,
    label: str,
    key: str = "record_id",
    test_share: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row of ``df``; ``key`` identifies a row.

    Only the per-class counts (one row per class) reach the driver. The full rows are read
    once more after the small count and ranking passes, which read only key and class.
    """
    counts = {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}
    if None in counts:
        raise SplitError("the label column holds nulls")
    quotas = split_quotas(counts, test_share)
    spark = df.sparkSession
    k = prefix_length(sum(counts.values()))
    max_bucket_rows = len(counts) * 16**k

    h = split_hash(key, seed)
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.conv(F.substring("_h", 1, k), 16, 10).cast("int"))
    # Per (class, bucket) row counts: at most classes x 16**k rows, whatever the input size.
    quota_df = spark.createDataFrame(list(quotas.items()), f"{label} string, _quota long")
    per_bucket = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (
        per_bucket.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
        .join(F.broadcast(quota_df), label)
        .withColumn(
            "_state",
            F.when(F.col("_before") + F.col("_cnt") <= F.col("_quota"), F.lit(0))  # all train
            .when(F.col("_before") >= F.col("_quota"), F.lit(1))  # all test
            .otherwise(F.lit(2)),  # holds the cut
        )
        .select(label, "_bucket", "_before", "_quota", "_state")
    )
    if max_bucket_rows <= BROADCAST_BUCKET_ROWS:
        per_bucket = F.broadcast(per_bucket)

    # The cut buckets are ranked on a narrow projection (key, class, hash) only; they hold at
    # most about ROWS_PER_BUCKET rows per class, so their assignment is broadcast back.
    narrow = hashed.select(key, label, "_h", "_bucket").join(per_bucket.filter(F.col("_state") == 2), [label, "_bucket"])
    rank_w = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    cut = narrow.select(
        F.col(key).alias("_cut_key"),
        F.when(F.col("_before") + F.row_number().over(rank_w) <= F.col("_quota"), F.lit("train"))
        .otherwise(F.lit("test"))
        .alias("_cut_split"),
    )
    # A hash bucket holds about n / 16**k rows, so the cut rows number about that per class.
    if sum(counts.values()) / 16**k * len(counts) <= BROADCAST_BUCKET_ROWS:
        cut = F.broadcast(cut)

    # One pass over the full rows: whole buckets take their state, cut rows their rank.
    tagged = hashed.join(per_bucket.select(label, "_bucket", "_state"), [label, "_bucket"])
    tagged = tagged.join(cut, tagged[key] == cut["_cut_key"], "left")
    out = tagged.withColumn(
        split_col,
        F.when(F.col("_state") == 0, F.lit("train"))
        .when(F.col("_state") == 1, F.lit("test"))
        .otherwise(F.col("_cut_split")),
    )
    return out.select(*df.columns, split_col)


def stratified_folds(df: DataFrame, label: str, key: str = "record_id", folds: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 to ``folds`` - 1); a class has equally many rows in each fold, or one more.

    Rows of a class are dealt out in turn, in the order of their keys' hashes. A row's place in that
    order is the count of all rows in earlier hash buckets plus its rank within its own bucket, so no
    task ever sorts a class.
    """
    k = prefix_length(df.count())
    h = split_hash(key, seed)
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.conv(F.substring("_h", 1, k), 16, 10).cast("int"))
    earlier = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy(label, "_bucket").agg(F.count("*").alias("_n")).select(label, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = hashed.join(sizes, [label, "_bucket"]).withColumn("_rank", F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_h", key)))
    return placed.select(*df.columns, ((F.col("_before") + F.col("_rank")) % folds).cast("int").alias("fold"))
