"""Cleaning operators: sentinels, label attachment and keep-first de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.functions import is_usable_label, normalize_label, null_if_sentinel

#: Rows that a single task can group in memory.
FEW_ROWS = 1_000_000


def null_sentinels(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace cells exactly equal to '?' with null in the given (default: all string) columns.

    A pure projection: no shuffle, column order and every other value are kept.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cols = set(columns)
    return df.select(*[null_if_sentinel(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def distinct_labels(labels: DataFrame, key: str = "record_id") -> DataFrame:
    """One label row per key. Repeated label rows are exact copies, so a distinct over the
    whole row (a hash aggregate on the row, combined map-side) serves."""
    return labels.distinct()


def side_by_side(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows equal in ``columns`` in one partition, for a grouping of rows that are mostly distinct.

    Without this, each task first groups the rows of its own file. That combines next to nothing, but
    holds every row of the file in memory and spills it to disk. Only partitions of the shuffle's
    size are grouped now. A group's running result stays small however many rows it has. Up to FEW_ROWS
    fit into memory anyway, so these stay as they are, in their order.
    """
    return df if df.count() <= FEW_ROWS else df.repartition(*columns)


def dedupe_keep_first(df: DataFrame, features: Sequence[str], key: str = "record_id") -> DataFrame:
    """Keep, per distinct feature tuple (nulls equal, text byte for byte), the row with the
    smallest ``key``.

    An aggregate of ``min(struct(key, rest...))`` over rows that :func:`side_by_side` has brought together.
    """
    rest = [c for c in df.columns if c not in features and c != key]
    packed = F.min(F.struct(F.col(key), *[F.col(c) for c in rest])).alias("_first")
    out = side_by_side(df, features).groupBy(*features).agg(packed)
    return out.select(
        *[F.col(f"_first.{key}").alias(key)]
        + [F.col(f"_first.{c}").alias(c) if c in rest else F.col(c) for c in df.columns if c != key]
    )


def keep_first_keys(df: DataFrame, features: Sequence[str], key: str = "record_id") -> DataFrame:
    """``key`` and features of the row kept per feature tuple, when no other column is needed.

    ``min(key)`` has a fixed-width buffer, so this runs as a hash aggregate (the struct form
    in :func:`dedupe_keep_first` needs a sort-based one).
    """
    return side_by_side(df, features).groupBy(*features).agg(F.min(key).alias(key)).select(key, *features)


def attach_labels(
    features: DataFrame,
    labels: DataFrame,
    key: str = "record_id",
    label: str = "income",
    how: str = "inner",
) -> DataFrame:
    """Join each row with its label by key; repeated label rows count once."""
    lab = distinct_labels(labels.select(key, label), key)
    return features.join(lab, key, how)


def usable_labels(labels: DataFrame, key: str = "record_id", label: str = "income") -> DataFrame:
    """Distinct labels of each key, normalised, keeping only the two known classes."""
    lab = distinct_labels(labels.select(key, label), key)
    return lab.select(key, normalize_label(label).alias(label)).filter(is_usable_label(label))


def sync_labels(labels: DataFrame, kept: DataFrame, key: str = "record_id") -> DataFrame:
    """Label rows whose key survived cleaning; a semi join, so no label row is created."""
    return labels.distinct().join(kept.select(key), key, "left_semi")
