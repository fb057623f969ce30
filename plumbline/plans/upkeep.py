"""Keeping the clean train and test tables up to date as records and labels arrive.

Every refresh takes in the arrivals since the last one and appends what they change:

* ``holders``: records that are the first of their kind, the smallest record_id among all with the
  same 14 features, each with the split that its kind has and the id that it replaces;
* ``labels``: usable labels;
* ``entries``: holders that have a label, rows of the training tables;
* ``gone``: ids that a smaller one has replaced since.

The training tables are the entries without those that are gone. The split follows from the features
alone, so a record that replaces another has its split, and nothing ever moves. Only rows that equal
a new arrival in their features or id are looked up in what was written before.

A refresh becomes part of the tables by one file, written last, that names its folder. One that was
stopped on the way has none; the next refresh starts from the same arrivals in a folder of its own.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import clean as C
from plumbline.plans.prepare import TEST_SHARE, sentinel_free
from plumbline.plans.sql import CLEAN_CTES
from plumbline.schema import FEATURES, LABEL
from plumbline.sources import tables
from plumbline.workspace import run_dir

UTC = datetime.timezone.utc
#: Arrivals up to each of these times make a refresh, then all others.
REFRESHES = (datetime.datetime(2024, 7, 1, tzinfo=UTC), datetime.datetime(2024, 12, 1, tzinfo=UTC), None)
#: Two hashes of a record's features that together tell its kind: no two kinds share 128 bits.
KIND = ["kind", "kind_too"]
PARTS = {
    "holders": ["record_id", *FEATURES, "ingested_at", "split", *KIND, "held_id"],
    "labels": ["record_id", LABEL, "labelled_at"],
    "entries": ["record_id", *FEATURES, LABEL, "split", "entered_at"],
    "gone": ["record_id"],
}
#: Text of a record's features, nulls left out. Kinds that share a text have the same split, nothing more.
_TEXT = "concat_ws('|', " + ", ".join(f"CAST({c} AS string)" for c in FEATURES) + ")"
_TEST_BELOW = int(TEST_SHARE * 2**32)


def split_of_kind() -> F.Column:
    """'test' for a fifth of all feature tuples, by a digest of their text."""
    drawn = F.conv(F.substring(F.md5(F.expr(_TEXT)), 1, 8), 16, 10).cast("long")
    return F.when(drawn < _TEST_BELOW, "test").otherwise("train")


def with_kind(rows: DataFrame) -> DataFrame:
    """Add the columns KIND. A hash passes over nulls, so each cell goes in with a mark for null."""
    cells = [x for c in FEATURES for x in (F.col(c).isNull(), F.col(c))]
    return rows.withColumns({KIND[0]: F.xxhash64(*cells), KIND[1]: F.xxhash64(F.lit(1), *cells)})


class TrainingTables:
    """The written tables under ``root``, as the finished refreshes left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def finished(self) -> list[tuple[str, int]]:
        """Folder of every finished refresh, and the time up to which it took arrivals, in microseconds."""
        try:
            rows = self.spark.read.schema("folder string, until long").parquet(f"{self.root}/finished").collect()
        except AnalysisException:  # none yet
            return []
        return [(r.folder, r.until) for r in rows]

    def part(self, name: str, folders: Sequence[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{f}/{name}" for f in folders]) if folders else None

    def rows(self) -> DataFrame:
        """The train and test tables: one row for each labelled record that is the first of its kind."""
        folders = [f for f, _ in self.finished()]
        return self.part("entries", folders).join(self.part("gone", folders), "record_id", "left_anti").select(PARTS["entries"])

    def refresh(self, records: DataFrame, labels: DataFrame, until: datetime.datetime | None = None) -> None:
        """Take in what arrived after the last refresh, up to and including ``until`` (default: all)."""
        finished = self.finished()
        folders = [f for f, _ in finished]
        since = max((t for _, t in finished), default=None)
        if until is None:
            latest = [rows.agg(F.max(F.unix_micros(time))).first()[0] for rows, time in ((records, "ingested_at"), (labels, "labelled_at"))]
            last = max((t for t in latest if t is not None), default=since or 0)
        else:
            last = int(until.timestamp()) * 1_000_000 + until.microsecond
        out = f"{self.root}/refresh-{uuid.uuid4().hex[:12]}"
        now = lambda name: self.spark.read.parquet(f"{out}/{name}")

        def new(rows: DataFrame, time: str) -> DataFrame:
            rows = rows if since is None else rows.filter(F.col(time) > F.timestamp_micros(F.lit(since)))
            return rows.filter(F.col(time) <= F.timestamp_micros(F.lit(last)))

        arrived = sentinel_free(new(records, "ingested_at").select("record_id", *FEATURES, "ingested_at"))
        # grouped and looked up by kind, so that features are shuffled once and earlier ones not at all
        arrived = C.dedupe_keep_first(with_kind(arrived), KIND).withColumn("split", split_of_kind())
        if folders:
            held = self.part("holders", folders).groupBy(*KIND).agg(F.min("record_id").alias("held_id"))
            arrived = arrived.join(held, KIND, "left").filter("held_id IS NULL OR record_id < held_id")
        else:
            arrived = arrived.withColumn("held_id", F.lit(None).cast("long"))
        arrived.select(PARTS["holders"]).write.parquet(f"{out}/holders")
        now("holders").filter("held_id IS NOT NULL").select(F.col("held_id").alias("record_id")).write.parquet(f"{out}/gone")
        usable = labels.select("record_id", "labelled_at", LABEL)
        new(usable, "labelled_at").distinct().withColumn(LABEL, C.normalize_label(LABEL)).filter(C.is_usable_label(LABEL)).select(PARTS["labels"]).write.parquet(f"{out}/labels")

        entries = now("holders").join(self.part("labels", [*folders, out]), "record_id")
        if folders:  # records that were waiting for their label
            before = self.part("holders", folders)
            # mostly few labels: once they are found by id, Spark can send them to the features instead of shuffling these
            late = now("labels").join(before, "record_id", "left_semi").join(self.part("gone", [*folders, out]), "record_id", "left_anti")
            late.write.parquet(f"{out}/late_labels")
            entries = entries.unionByName(before.join(now("late_labels"), "record_id"))
        entries.withColumn("entered_at", F.greatest("ingested_at", "labelled_at")).select(PARTS["entries"]).write.parquet(f"{out}/entries")
        done = self.spark.createDataFrame([(out, last)], "folder string, until long")
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/finished")


def refresh_training_tables(spark: SparkSession, tables_dir: str, refreshes: Sequence[datetime.datetime | None] = REFRESHES) -> DataFrame:
    """The train and test tables after taking in the given tables' arrivals in several refreshes."""
    kept = TrainingTables(spark, run_dir(spark, "refresh_training_tables", tables_dir))
    for until in refreshes:
        kept.refresh(tables.records(spark, tables_dir), tables.labels(spark, tables_dir), until)
    return kept.rows()


REFRESH_TRAINING_TABLES_SQL = f"""
WITH {CLEAN_CTES}
SELECT c.record_id, {', '.join('c.' + f for f in FEATURES)}, c.income,
       CASE WHEN CAST('0x' || substr(md5({_TEXT.replace('CAST(', 'CAST(c.')}), 1, 8) AS BIGINT) < {_TEST_BELOW} THEN 'test' ELSE 'train' END AS split,
       greatest(r.ingested_at, l.labelled_at) AS entered_at
FROM clean c
JOIN (SELECT DISTINCT record_id, ingested_at FROM census_records) r USING (record_id)
JOIN (SELECT DISTINCT record_id, labelled_at FROM census_labels) l USING (record_id)"""
