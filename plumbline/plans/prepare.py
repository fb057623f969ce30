"""Cleaning and splitting jobs: raw records and labels to a labelled, split table.

Steps of ``clean_and_split``, in order:

1. exact repeated record rows count once;
2. in the string features a cell exactly '?' becomes null;
3. among rows equal in all 14 features (nulls equal) the smallest ``record_id`` survives;
4. the label is attached by ``record_id`` and normalised (dots removed, white space stripped);
5. rows without a usable label ('<=50K' or '>50K') leave the output;
6. an exact, seeded 80/20 stratified split.

Steps 1 and 3 are one aggregate; step 4 is one shuffle join; step 6 adds a tiny
count table and ranks only the hash bucket that holds each class's cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import functions as fx
from plumbline.operators import clean as C
from plumbline.operators.split import stratified_split as _stratified_split
from plumbline.plans.sql import FEATURE_LIST, SENTINEL_FREE_RECORDS, SPLIT_CTES, normalized
from plumbline.schema import FEATURES, LABEL, RECORDS_SCHEMA, STRING_FEATURES
from plumbline.sources import tables
from plumbline.workspace import files_fingerprint, fingerprint, job_dir, reuse_or_run, write_by_split

SPLIT_SEED = 42
TEST_SHARE = 0.2


# ---------------------------------------------------------------- frame-level building blocks


def sentinel_free(records: DataFrame) -> DataFrame:
    return C.null_sentinels(records, STRING_FEATURES)


def deduplicated(records: DataFrame) -> DataFrame:
    """Steps 1 to 3. The keep-first aggregate also collapses exact repeated rows."""
    return C.dedupe_keep_first(sentinel_free(records), FEATURES, "record_id")


def deduplicated_keys(records: DataFrame) -> DataFrame:
    """Steps 1 to 3 keeping only record_id and the 14 features (a hash aggregate)."""
    return C.keep_first_keys(sentinel_free(records), FEATURES, "record_id")


def clean_rows(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Steps 1 to 5: record_id, the 14 features after step 2 and the normalised income."""
    return deduplicated_keys(records).join(C.usable_labels(labels), "record_id")


def split_rows(
    records: DataFrame, labels: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Steps 1 to 6 without writing anything."""
    return _stratified_split(clean_rows(records, labels), LABEL, "record_id", test_share, seed)


class PreparedTables:
    """Locations written by :func:`write_clean_and_split`."""

    def __init__(self, root: str):
        self.root = root
        self.processed = f"{root}/processed"
        self.backup = f"{root}/backup"
        self.quarantine = f"{root}/quarantine"
        self.summary = f"{root}/summary"


def write_clean_and_split(
    records: DataFrame,
    labels: DataFrame,
    out_root: str,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> PreparedTables:
    """Run steps 1 to 6, write the split table partitioned by ``split``, quarantine rows
    without a usable label and copy the processed table to the backup zone.

    The de-duplicated, labelled rows are written once to a staging table; the split, the
    quarantine and the class counts all read that table, so the dedupe shuffle and the label
    join run once and a lost executor never forces them to run again.
    """
    loc = PreparedTables(out_root)
    staging = f"{out_root}/staging"
    dedup = deduplicated_keys(records)
    lab = C.distinct_labels(labels.select("record_id", LABEL))
    staged = dedup.join(lab, "record_id", "left").select(
        "record_id", *FEATURES, F.col(LABEL).alias("raw_income"), fx.normalize_label(LABEL).alias(LABEL)
    )
    staged.write.parquet(staging)
    staged = records.sparkSession.read.parquet(staging)
    usable = F.coalesce(fx.is_usable_label(LABEL), F.lit(False))
    clean = staged.filter(usable).select("record_id", *FEATURES, LABEL)
    out = _stratified_split(clean, LABEL, "record_id", test_share, seed)
    write_by_split(out, loc.processed)
    staged.filter(~usable).write.parquet(loc.quarantine)
    copy_split_table(records.sparkSession, loc.processed, loc.backup)
    spark = records.sparkSession
    split_summary_of(records, read_split_table(spark, loc.processed)).write.json(loc.summary)
    return loc


def copy_split_table(spark: SparkSession, source: str, target: str) -> None:
    """Copy a written split table to a new location (which must not exist yet)."""
    write_by_split(spark.read.parquet(source), target)


def read_split_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select("record_id", *FEATURES, LABEL, "split")


def prepared(spark: SparkSession, tables_dir: str) -> PreparedTables:
    """The written clean-and-split outputs for a folder of raw tables.

    The job runs unless finished outputs for the same input files, parameters and library
    code are already in place.
    """
    key = fingerprint(
        "clean_and_split",
        files_fingerprint(spark, tables.table_path(tables_dir, "census_records")),
        files_fingerprint(spark, tables.table_path(tables_dir, "census_labels")),
        repr((TEST_SHARE, SPLIT_SEED)),
    )
    records = tables.records(spark, tables_dir)
    labels = tables.labels(spark, tables_dir)
    root = reuse_or_run(
        spark, job_dir(spark, "clean_and_split", tables_dir), key, lambda out: write_clean_and_split(records, labels, out)
    )
    return PreparedTables(root)


def split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written split table, produced on demand."""
    return read_split_table(spark, prepared(spark, tables_dir).processed)


def one_row(*parts: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side without a join."""
    from functools import reduce

    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


# ---------------------------------------------------------------------------- table-level jobs


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with every string feature cell exactly '?' turned into null."""
    return sentinel_free(tables.records(spark, tables_dir))


NULL_SENTINELS_SQL = SENTINEL_FREE_RECORDS


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct feature tuple after sentinel replacement: the smallest record_id."""
    return deduplicated(tables.records(spark, tables_dir)).select(*RECORDS_SCHEMA.fieldNames())


DEDUPE_KEEP_FIRST_SQL = f"""
WITH sent AS ({SENTINEL_FREE_RECORDS})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {FEATURE_LIST} ORDER BY record_id) AS rn FROM sent)
WHERE rn = 1"""


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled rows with an exact 80/20 stratified split (seed 42)."""
    return split_table(spark, tables_dir).select("record_id", LABEL, "split")


STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT record_id, income, split FROM splitted"


def clean_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned, split table (plus quarantine and backup) and return it."""
    return split_table(spark, tables_dir)


CLEAN_AND_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT * FROM splitted"


def split_summary_of(raw_records: DataFrame, split: DataFrame) -> DataFrame:
    """Raw, clean, train and test counts, split shares and classes per split (one row)."""
    n_raw = raw_records.agg(F.count(F.lit(1)).alias("n_rows_raw"))
    per_class = split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))
    summary = per_class.agg(
        F.sum("n").alias("n_rows_clean"),
        F.sum(F.when(F.col("split") == "train", F.col("n")).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("split") == "test", F.col("n")).otherwise(0)).alias("n_test"),
        F.map_from_entries(
            F.array_sort(F.collect_list(F.when(F.col("split") == "train", F.struct(LABEL, "n"))))
        ).alias("class_dist_train"),
        F.map_from_entries(
            F.array_sort(F.collect_list(F.when(F.col("split") == "test", F.struct(LABEL, "n"))))
        ).alias("class_dist_test"),
    )
    out = one_row(n_raw, summary)

    def pct(c):
        return F.bround(F.try_divide(F.col(c) * F.lit(100.0), F.col("n_rows_clean")), 1)
    return out.select(
        F.col("n_rows_raw").cast("bigint"),
        F.coalesce(F.col("n_rows_clean"), F.lit(0)).cast("bigint").alias("n_rows_clean"),
        F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        pct("n_train").alias("train_pct"),
        pct("n_test").alias("test_pct"),
        "class_dist_train",
        "class_dist_test",
    )


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_summary_of(tables.records(spark, tables_dir), split_table(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw label as delivered, and per normalised label in each split."""
    raw = (
        tables.labels(spark, tables_dir)
        .filter(F.col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("raw").alias("stage"), LABEL, "n")
    )
    split = (
        split_table(spark, tables_dir)
        .groupBy("split", LABEL)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("split").alias("stage"), LABEL, "n")
    )
    return raw.unionByName(split)


CLASS_DISTRIBUTION_SQL = f"""
WITH {SPLIT_CTES}
SELECT 'raw' AS stage, income, CAST(count(*) AS BIGINT) AS n FROM census_labels
WHERE income IS NOT NULL GROUP BY income
UNION ALL
SELECT split AS stage, income, CAST(count(*) AS BIGINT) AS n FROM splitted GROUP BY split, income"""


def normalize_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw label value (null included), its normalised form and its row count."""
    lab = tables.labels(spark, tables_dir)
    return lab.groupBy(F.col(LABEL).alias("raw")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "raw", fx.normalize_label("raw").alias("normalized"), "n_rows"
    )


NORMALIZE_LABEL_SQL = f"""
SELECT income AS raw, {normalized('income')} AS normalized, CAST(count(*) AS BIGINT) AS n_rows
FROM census_labels GROUP BY income"""


def unwrap_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows with list-valued labels unwrapped to their first element; text unchanged."""
    lab = spark.read.parquet(tables.table_path(tables_dir, "census_labels"))  # the label's own type counts here
    dtype = lab.schema[LABEL].dataType
    return lab.select("record_id", fx.unwrap_label(LABEL, dtype).alias(LABEL), "labelled_at")


UNWRAP_LABELS_SQL = "SELECT record_id, income, labelled_at FROM census_labels"


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records inner-joined with their raw label by record_id."""
    rec = tables.records(spark, tables_dir).distinct()
    return C.attach_labels(rec, tables.labels(spark, tables_dir)).select(
        *RECORDS_SCHEMA.fieldNames(), LABEL
    )


ATTACH_LABELS_SQL = """
SELECT r.*, l.income
FROM (SELECT DISTINCT * FROM census_records) r
JOIN (SELECT DISTINCT record_id, income FROM census_labels) l USING (record_id)"""


def sync_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows whose record survived keep-first de-duplication."""
    kept = deduplicated_keys(tables.records(spark, tables_dir))
    return C.sync_labels(tables.labels(spark, tables_dir), kept).select("record_id", LABEL, "labelled_at")


SYNC_LABELS_SQL = f"""
WITH sent AS ({SENTINEL_FREE_RECORDS}),
dedup AS (SELECT record_id FROM (
  SELECT record_id, row_number() OVER (PARTITION BY {FEATURE_LIST} ORDER BY record_id) AS rn FROM sent)
  WHERE rn = 1)
SELECT DISTINCT record_id, income, labelled_at FROM census_labels
WHERE record_id IN (SELECT record_id FROM dedup)"""


def conflicting_duplicate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-identical record groups carrying two or more distinct normalised labels."""
    rec = sentinel_free(tables.records(spark, tables_dir)).select("record_id", *FEATURES).distinct()
    lab = C.distinct_labels(tables.labels(spark, tables_dir).select("record_id", LABEL)).select(
        "record_id", fx.normalize_label(LABEL).alias("label")
    )
    rows = rec.join(lab, "record_id", "left")
    # rows hold one row per (record_id, feature tuple), so a plain count counts distinct ids.
    # min(record_id) keeps the aggregate hash-based; the kept row's label is looked up after
    # the filter, when only conflicting groups remain.
    groups = rows.groupBy(*FEATURES).agg(
        F.min("record_id").alias("first_record_id"),
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    conflicting = groups.filter(F.size("labels") >= 2).select("first_record_id", "n_records", "labels")
    kept = lab.select(F.col("record_id").alias("first_record_id"), F.col("label").alias("kept_income"))
    return conflicting.join(kept, "first_record_id", "left").select(
        "first_record_id",
        F.col("n_records").cast("bigint"),
        "kept_income",
        "labels",
    )


CONFLICTING_DUPLICATE_LABELS_SQL = f"""
WITH sent AS (SELECT DISTINCT record_id, {FEATURE_LIST} FROM ({SENTINEL_FREE_RECORDS})),
lab AS (SELECT DISTINCT record_id, {normalized('income')} AS label FROM census_labels),
rows AS (SELECT s.*, l.label FROM sent s LEFT JOIN lab l USING (record_id)),
g AS (
  SELECT min(record_id) AS first_record_id, CAST(count(DISTINCT record_id) AS BIGINT) AS n_records,
         list_sort(list_distinct(list(label))) AS labels
  FROM rows GROUP BY {FEATURE_LIST})
SELECT g.first_record_id, g.n_records, r.label AS kept_income, g.labels
FROM g JOIN rows r ON r.record_id = g.first_record_id
WHERE len(g.labels) >= 2"""


def split_integrity_of(split: DataFrame, expected: DataFrame) -> DataFrame:
    """Disjointness, completeness and feature-row sharing of a written split (one row)."""
    is_test = (F.col("split") == "test").cast("int")
    # Two splits only: a key or tuple is in both when the min and max of is_test differ, a
    # hash aggregate with no distinct expansion.
    ids = split.groupBy("record_id").agg(
        (F.max(is_test) - F.min(is_test) + 1).alias("n_splits"),
    )
    exp = expected.select("record_id").distinct().withColumn("_exp", F.lit(True))
    both = ids.join(exp, "record_id", "full_outer")
    id_stats = both.agg(
        F.count_if(F.col("_exp")).alias("n_expected"),
        F.count_if(F.col("n_splits") > 1).alias("n_both"),
        F.count_if(F.col("_exp") & F.col("n_splits").isNull()).alias("n_missing"),
        F.count_if(F.col("n_splits").isNotNull() & F.col("_exp").isNull()).alias("n_extra"),
    )
    shared = (
        C.side_by_side(split, FEATURES)
        .groupBy(*FEATURES)
        .agg((F.max(is_test) - F.min(is_test) + 1).alias("k"))
        .agg(F.count_if(F.col("k") > 1).alias("n_shared_features"))
    )
    out = one_row(id_stats, shared)
    return out.select(
        *[F.col(c).cast("bigint") for c in ["n_expected", "n_both", "n_missing", "n_extra", "n_shared_features"]],
        (
            (F.col("n_both") == 0)
            & (F.col("n_missing") == 0)
            & (F.col("n_extra") == 0)
            & (F.col("n_shared_features") == 0)
        ).alias("ok"),
    )


def split_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    expected = clean_rows(tables.records(spark, tables_dir), tables.labels(spark, tables_dir))
    return split_integrity_of(split_table(spark, tables_dir), expected)


def snapshot_split_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the processed split table to the backup zone and compare the copy per split."""
    loc = prepared(spark, tables_dir)
    backup = f"{job_dir(spark, 'snapshot_split_tables', tables_dir)}/backup"
    # The backup zone is this job's own folder; each snapshot replaces the older copy.
    write_by_split(spark.read.parquet(loc.processed), backup, mode="overwrite")
    return compare_copies(spark.read.parquet(loc.processed), spark.read.parquet(backup))


def compare_copies(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Per split: row counts of both sides and whether they hold the same multiset of rows.

    Rows are compared as whole tuples by grouping (nulls equal), one shuffle per side.
    """
    cols = [c for c in source.columns if c != "split"]
    src = source.groupBy("split", *cols).agg(F.count(F.lit(1)).alias("_ns"))
    cpy = copy.select(*source.columns).groupBy("split", *cols).agg(F.count(F.lit(1)).alias("_nc"))
    cond = [src[c].eqNullSafe(cpy[c]) for c in ["split", *cols]]
    j = src.join(cpy, cond, "full_outer").select(
        F.coalesce(src["split"], cpy["split"]).alias("split"), "_ns", "_nc"
    )
    return j.groupBy("split").agg(
        F.coalesce(F.sum("_ns"), F.lit(0)).cast("bigint").alias("n_source"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("bigint").alias("n_copy"),
        F.bool_and(F.coalesce(F.col("_ns") == F.col("_nc"), F.lit(False))).alias("same"),
    )


def split_balance_by_enumerator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows per enumerator, to confirm the hash split does not skew channels.

    Each split row is matched with the enumerator of its record; the bulk channel holding a
    large share of rows is combined map-side by the partial aggregate.
    """
    split = split_table(spark, tables_dir).select("record_id", "split")
    owners = tables.records(spark, tables_dir).select("record_id", "enumerator_id").distinct()
    rows = split.join(owners, "record_id")
    out = rows.groupBy("enumerator_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    return out.select(
        "enumerator_id",
        F.col("n_train").cast("bigint"),
        F.col("n_test").cast("bigint"),
        (F.col("n_test") / (F.col("n_train") + F.col("n_test"))).alias("test_share"),
    )


SPLIT_BALANCE_BY_ENUMERATOR_SQL = f"""
WITH {SPLIT_CTES},
  o AS (SELECT DISTINCT record_id, enumerator_id FROM census_records)
SELECT enumerator_id, CAST(count_if(split = 'train') AS BIGINT) AS n_train,
       CAST(count_if(split = 'test') AS BIGINT) AS n_test, count_if(split = 'test') / count(*) AS test_share
FROM splitted JOIN o USING (record_id) GROUP BY enumerator_id"""
