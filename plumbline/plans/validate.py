"""Validation and profiling jobs over the raw record and label tables.

None of them changes data: they check the feature contract, profile nulls, quartile fences,
outliers and duplicates, and compare the record and label tables. ``validate_raw_tables``
combines them into one report that is also written as JSON.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline import functions as fx
from plumbline.operators import clean as C
from plumbline.operators import contracts as K
from plumbline.operators import profile as P
from plumbline.operators import ranks
from plumbline.plans.sql import FEATURE_LIST, normalized
from plumbline.schema import FEATURES, LABEL, RECORD_KEYS, STRING_FEATURES
from plumbline.sources import tables
from plumbline.workspace import run_dir

_NUM_LIST = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def _numeric(records: DataFrame) -> list[str]:
    return [n for n, _, _ in P.numeric_columns(records.schema, exclude=RECORD_KEYS)]


def _rules(spark: SparkSession, tables_dir: str) -> list[K.ColumnRule]:
    return K.load_rules(tables.feature_contract(spark, tables_dir))


def records_with_income(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Every record row (repeats kept) with the raw income of its record_id, null if none."""
    lab = C.distinct_labels(labels.select("record_id", LABEL))
    return records.join(lab, "record_id", "left")


_WITH_INCOME_SQL = """r AS (
  SELECT c.*, l.income FROM census_records c
  LEFT JOIN (SELECT DISTINCT record_id, income FROM census_labels) l USING (record_id))"""


# ---------------------------------------------------------------- schema-level checks


def numeric_column_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric feature columns of the record table (identifiers and timestamps excluded)."""
    cols = P.numeric_columns(tables.file_schema(spark, tables_dir, "census_records"), exclude=RECORD_KEYS)
    return spark.createDataFrame(cols, "column_name string, position int, data_type string")


NUMERIC_COLUMN_LIST_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, lower(data_type) AS data_type
FROM information_schema.columns
WHERE table_name = 'census_records'
  AND data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
  AND column_name NOT IN ('record_id', 'enumerator_id', 'batch_id')"""


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract column's presence and type compatibility."""
    return K.check_columns(spark, tables.file_schema(spark, tables_dir, "census_records"), _rules(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, feature columns and distinct record ids of the record and label tables."""
    rec = tables.records(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_id").alias("n_distinct_ids")
    )
    lab = tables.labels(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_id").alias("n_distinct_ids")
    )
    return rec.select(
        F.lit("census_records").alias("table_name"),
        F.col("n_rows").cast("bigint"),
        F.lit(len(FEATURES)).cast("bigint").alias("n_features"),
        F.col("n_distinct_ids").cast("bigint"),
    ).unionByName(
        lab.select(
            F.lit("census_labels").alias("table_name"),
            F.col("n_rows").cast("bigint"),
            F.lit(1).cast("bigint").alias("n_features"),
            F.col("n_distinct_ids").cast("bigint"),
        )
    )


TABLE_SHAPE_SQL = """
SELECT 'census_records' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(14 AS BIGINT) AS n_features,
       CAST(count(DISTINCT record_id) AS BIGINT) AS n_distinct_ids FROM census_records
UNION ALL
SELECT 'census_labels', CAST(count(*) AS BIGINT), CAST(1 AS BIGINT), CAST(count(DISTINCT record_id) AS BIGINT)
FROM census_labels"""


# ---------------------------------------------------------------- contract checks on data


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_not_null(tables.records(spark, tables_dir), _rules(spark, tables_dir))


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT nullable FROM feature_contract WHERE column_name = '{c}') AS nullable, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
    f"(SELECT nullable FROM feature_contract WHERE column_name = '{c}') OR count_if({c} IS NULL) = 0 AS ok "
    f"FROM census_records"
    for c in FEATURES
)

_BOUND_FAIL_SQL = """CASE f.rule WHEN 'in_range' THEN v < f.lower OR v > f.upper
                 WHEN 'greater_than' THEN v <= f.lower
                 WHEN 'greater_than_or_equal_to' THEN v < f.lower END"""

_NUMERIC_LONG_SQL = f"""num AS (
  UNPIVOT (SELECT record_id, {', '.join(_NUM_LIST)} FROM census_records)
  ON {', '.join(_NUM_LIST)} INTO NAME column_name VALUE v)"""


def check_value_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_value_rules(tables.records(spark, tables_dir), _rules(spark, tables_dir))


CHECK_VALUE_RULES_SQL = f"""
WITH {_NUMERIC_LONG_SQL}
SELECT f.column_name, f.rule, CAST(count_if({_BOUND_FAIL_SQL}) AS BIGINT) AS n_fail,
       count_if({_BOUND_FAIL_SQL}) = 0 AS ok
FROM feature_contract f LEFT JOIN num USING (column_name)
WHERE f.rule IS NOT NULL
GROUP BY f.column_name, f.rule"""


def failure_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract failure of every raw row: record_id, column, check and value as text."""
    return K.failure_cases(tables.records(spark, tables_dir), _rules(spark, tables_dir))


_FAILURES_SQL = f"""
  allv AS (
    SELECT * FROM (SELECT record_id, {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in FEATURES)}
                   FROM census_records)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN ({FEATURE_LIST}))),
  nn AS (
    SELECT a.record_id, a.column_name, 'not_nullable' AS "check", a.v AS failure_case
    FROM allv a JOIN feature_contract f USING (column_name)
    WHERE a.v IS NULL AND NOT f.nullable),
  {_NUMERIC_LONG_SQL},
  bf AS (
    SELECT n.record_id, n.column_name, f.rule AS "check", CAST(n.v AS VARCHAR) AS failure_case
    FROM num n JOIN feature_contract f USING (column_name)
    WHERE f.rule IS NOT NULL AND {_BOUND_FAIL_SQL.replace('v ', 'n.v ')}),
  cases AS (SELECT * FROM nn UNION ALL SELECT * FROM bf)"""

FAILURE_CASES_SQL = f"""
WITH {_FAILURES_SQL}
SELECT record_id, column_name, "check", failure_case, false AS valid FROM cases"""


def failure_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total failures and the first five failure cases."""
    return K.failure_sample(failure_cases(spark, tables_dir))


FAILURE_SAMPLE_SQL = f"""
WITH {_FAILURES_SQL}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM cases) AS n_failures, column_name, "check", record_id, failure_case
FROM cases ORDER BY column_name, "check", record_id, failure_case NULLS FIRST LIMIT 5"""


# ---------------------------------------------------------------- profiles


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of null cells per feature and label column, columns with nulls only."""
    rows = records_with_income(tables.records(spark, tables_dir), tables.labels(spark, tables_dir))
    return P.null_profile(rows, FEATURES + [LABEL])


NULL_PROFILE_SQL = f"""
WITH {_WITH_INCOME_SQL},
p AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
    f"round_even(CAST(count_if({c} IS NULL) AS DOUBLE) * 100 / count(*), 4) AS pct FROM r"
    for c in FEATURES + [LABEL])})
SELECT * FROM p WHERE n_null > 0"""


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and 1.5-IQR fences of every numeric feature."""
    rec = tables.records(spark, tables_dir)
    return P.quartile_aggregate(rec, _numeric(rec))


IQR_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n_values,
      quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
      quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr,
      quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower,
      quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper
    FROM census_records"""
    for c in _NUM_LIST
)


def iqr_bounds_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles (rank error below 1/1000 of the values) and fences; fixed memory."""
    rec = tables.records(spark, tables_dir)
    return P.quartile_aggregate(rec, _numeric(rec), approx_accuracy=10_000)


def _fences(spark: SparkSession, tables_dir: str) -> list[P.Fence]:
    return P.fences(iqr_bounds(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose numeric feature lies strictly outside its column's fences."""
    return P.iqr_outliers(tables.records(spark, tables_dir), _fences(spark, tables_dir))


_OUTLIERS_SQL = f"""
  b AS ({IQR_BOUNDS_SQL}),
  {_NUMERIC_LONG_SQL},
  o AS (SELECT n.column_name, n.record_id, n.v AS value FROM num n JOIN b USING (column_name)
        WHERE n.v < b.lower OR n.v > b.upper)"""

IQR_OUTLIERS_SQL = f"WITH {_OUTLIERS_SQL} SELECT column_name, record_id, CAST(value AS BIGINT) AS value FROM o"


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.outlier_counts(tables.records(spark, tables_dir), _fences(spark, tables_dir))


OUTLIER_COUNTS_SQL = f"""
WITH {_OUTLIERS_SQL}
SELECT o.column_name, CAST(count(*) AS BIGINT) AS n_outliers, count(*) / any_value(b.n_values) AS share
FROM o JOIN b USING (column_name) GROUP BY o.column_name"""


def first_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 50 distinct outlier record ids per column, by record id."""
    return P.first_outliers(iqr_outliers(spark, tables_dir), 50)


FIRST_OUTLIERS_SQL = f"""
WITH {_OUTLIERS_SQL},
d AS (SELECT DISTINCT column_name, record_id FROM o),
k AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY record_id) AS rank FROM d)
SELECT column_name, record_id, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 50"""


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate rows over the 14 features together with the raw label."""
    rows = records_with_income(tables.records(spark, tables_dir), tables.labels(spark, tables_dir))
    return P.duplicate_count(rows, FEATURES + [LABEL])


DUPLICATE_COUNT_SQL = f"""
WITH {_WITH_INCOME_SQL},
g AS (SELECT count(*) AS c FROM r GROUP BY {FEATURE_LIST}, income)
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicates, CAST(count_if(c > 1) AS BIGINT) AS n_groups FROM g"""


def check_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, matched ids, unlabelled records, orphan labels and repeats of both tables."""
    rec = tables.records(spark, tables_dir).groupBy("record_id").agg(F.count(F.lit(1)).alias("_r"))
    lab = tables.labels(spark, tables_dir).groupBy("record_id").agg(F.count(F.lit(1)).alias("_l"))
    j = rec.join(lab, "record_id", "full_outer")
    out = j.agg(
        F.coalesce(F.sum("_r"), F.lit(0)).alias("n_records"),
        F.coalesce(F.sum("_l"), F.lit(0)).alias("n_labels"),
        F.count_if(F.col("_r").isNotNull() & F.col("_l").isNotNull()).alias("n_matched"),
        F.count_if(F.col("_r").isNotNull() & F.col("_l").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("_r").isNull() & F.col("_l").isNotNull()).alias("n_orphan_labels"),
        F.coalesce(F.sum(F.col("_r") - 1), F.lit(0)).alias("n_repeated_records"),
        F.coalesce(F.sum(F.col("_l") - 1), F.lit(0)).alias("n_repeated_labels"),
    )
    return out.select(
        F.col("n_records").cast("bigint"),
        F.col("n_labels").cast("bigint"),
        (F.col("n_records") == F.col("n_labels")).alias("aligned"),
        *[
            F.col(c).cast("bigint")
            for c in ["n_matched", "n_unlabelled", "n_orphan_labels", "n_repeated_records", "n_repeated_labels"]
        ],
    )


CHECK_ALIGNMENT_SQL = """
WITH r AS (SELECT record_id, count(*) AS c FROM census_records GROUP BY record_id),
l AS (SELECT record_id, count(*) AS c FROM census_labels GROUP BY record_id)
SELECT CAST((SELECT sum(c) FROM r) AS BIGINT) AS n_records, CAST((SELECT sum(c) FROM l) AS BIGINT) AS n_labels,
       (SELECT sum(c) FROM r) = (SELECT sum(c) FROM l) AS aligned,
       CAST((SELECT count(*) FROM r JOIN l USING (record_id)) AS BIGINT) AS n_matched,
       CAST((SELECT count(*) FROM r WHERE record_id NOT IN (SELECT record_id FROM l)) AS BIGINT) AS n_unlabelled,
       CAST((SELECT count(*) FROM l WHERE record_id NOT IN (SELECT record_id FROM r)) AS BIGINT) AS n_orphan_labels,
       CAST((SELECT sum(c - 1) FROM r) AS BIGINT) AS n_repeated_records,
       CAST((SELECT sum(c - 1) FROM l) AS BIGINT) AS n_repeated_labels"""


# ---------------------------------------------------------------- per-source and per-time profiles


def quality_by_enumerator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, re-deliveries, sentinel rows, null rows and contract-failure rows per enumerator.

    One partial aggregate: the enumerator holding a large share of rows is combined map-side;
    the distinct record count first groups by (enumerator, record) so it spreads evenly.
    """
    rec = tables.records(spark, tables_dir)
    rules = _rules(spark, tables_dir)
    sentinel = F.lit(False)
    for c in STRING_FEATURES:
        sentinel = sentinel | F.coalesce(F.col(c) == F.lit("?"), F.lit(False))
    nulls = F.lit(False)
    for c in FEATURES:
        nulls = nulls | K.is_missing(rec, c)
    rule = K.any_failure(rec, rules)
    flagged = rec.select(
        "enumerator_id", "record_id", sentinel.alias("_s"), nulls.alias("_n"), rule.alias("_r")
    )
    out = flagged.groupBy("enumerator_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        F.count_if("_s").alias("n_sentinel_rows"),
        F.count_if("_n").alias("n_null_rows"),
        F.count_if("_r").alias("n_rule_rows"),
        F.count_if(F.col("_s") | F.col("_n") | F.col("_r")).alias("_bad"),
    )
    return out.select(
        "enumerator_id",
        *[F.col(c).cast("bigint") for c in ["n_rows", "n_records", "n_sentinel_rows", "n_null_rows", "n_rule_rows"]],
        (F.col("_bad") / F.col("n_rows")).alias("bad_share"),
    )


def null_profile_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and '?' percentages per feature column and UTC collection month; all pairs listed."""
    rec = tables.records(spark, tables_dir).withColumn("month", fx.utc_month("collected_at"))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(FEATURES):
        aggs.append(F.count_if(K.is_missing(rec, c)).alias(f"_n{i}"))
        if c in STRING_FEATURES:
            aggs.append(F.count_if(F.col(c) == F.lit("?")).alias(f"_s{i}"))
    per_month = rec.groupBy("month").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("n_null"),
                (F.col(f"_s{i}") if c in STRING_FEATURES else F.lit(0)).cast("bigint").alias("n_sentinel"),
            )
            for i, c in enumerate(FEATURES)
        ]
    )
    long = per_month.select("month", F.col("n_rows").cast("bigint"), F.inline(entries))
    return long.select(
        "month",
        "column_name",
        "n_rows",
        "n_null",
        "n_sentinel",
        F.bround(F.col("n_null") * F.lit(100.0) / F.col("n_rows"), 4).alias("null_pct"),
        F.bround(F.col("n_sentinel") * F.lit(100.0) / F.col("n_rows"), 4).alias("sentinel_pct"),
    )


NULL_PROFILE_BY_MONTH_SQL = f"""
WITH m AS (SELECT *, CAST(date_trunc('month', collected_at AT TIME ZONE 'UTC') AS DATE) AS month FROM census_records),
p AS ({' UNION ALL '.join(
    f"SELECT month, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
    + (f"CAST(count_if({c} = '?') AS BIGINT)" if c in STRING_FEATURES else "CAST(0 AS BIGINT)")
    + " AS n_sentinel FROM m GROUP BY month"
    for c in FEATURES)})
SELECT month, column_name, n_rows, n_null, n_sentinel,
       round_even(CAST(n_null AS DOUBLE) * 100 / n_rows, 4) AS null_pct,
       round_even(CAST(n_sentinel AS DOUBLE) * 100 / n_rows, 4) AS sentinel_pct
FROM p"""


def outliers_by_enumerator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers per enumerator and numeric column against table-wide fences."""
    rec = tables.records(spark, tables_dir)
    fence_list = _fences(spark, tables_dir)
    aggs = []
    for i, f in enumerate(fence_list):
        aggs += [F.count_if(P.outside(f.column_name, f)).alias(f"_o{i}"), F.count(f.column_name).alias(f"_n{i}")]
    per = rec.groupBy("enumerator_id").agg(*aggs)
    long = per.select(
        "enumerator_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.column_name).alias("column_name"),
                        F.col(f"_o{i}").cast("bigint").alias("n_outliers"),
                        F.col(f"_n{i}").cast("bigint").alias("n_rows"),
                    )
                    for i, f in enumerate(fence_list)
                ]
            )
        ),
    )
    return long.filter(F.col("n_outliers") > 0).withColumn("share", F.col("n_outliers") / F.col("n_rows"))


OUTLIERS_BY_ENUMERATOR_SQL = f"""
WITH b AS ({IQR_BOUNDS_SQL}),
num AS (
  UNPIVOT (SELECT enumerator_id, {', '.join(_NUM_LIST)} FROM census_records)
  ON {', '.join(_NUM_LIST)} INTO NAME column_name VALUE v),
g AS (SELECT enumerator_id, column_name, CAST(count_if(v < b.lower OR v > b.upper) AS BIGINT) AS n_outliers,
             CAST(count(v) AS BIGINT) AS n_rows
      FROM num JOIN b USING (column_name) GROUP BY enumerator_id, column_name)
SELECT enumerator_id, column_name, n_outliers, n_rows, n_outliers / n_rows AS share FROM g WHERE n_outliers > 0"""


def label_coverage_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, re-deliveries, labelled and usably-labelled records per delivery batch."""
    rec = tables.records(spark, tables_dir)
    rows = rec.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = rec.select("batch_id", "record_id").distinct()
    lab = (
        C.distinct_labels(tables.labels(spark, tables_dir).select("record_id", LABEL))
        .select(
            "record_id",
            F.lit(True).alias("_has"),
            F.coalesce(fx.is_usable_label(fx.normalize_label(LABEL)), F.lit(False)).alias("_usable"),
        )
    )
    cov = (
        pairs.join(lab, "record_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("_has").alias("n_labelled"),
            F.count_if(F.coalesce(F.col("_usable"), F.lit(False))).alias("n_usable"),
        )
    )
    return rows.join(cov, "batch_id").select(
        "batch_id",
        *[F.col(c).cast("bigint") for c in ["n_rows", "n_records", "n_labelled", "n_usable"]],
        (F.col("n_labelled") / F.col("n_records")).alias("labelled_share"),
    )


LABEL_COVERAGE_BY_BATCH_SQL = f"""
WITH lab AS (SELECT DISTINCT record_id, {normalized('income')} IN ('<=50K', '>50K') AS usable FROM census_labels),
pairs AS (SELECT DISTINCT batch_id, record_id FROM census_records),
rows AS (SELECT batch_id, count(*) AS n_rows FROM census_records GROUP BY batch_id),
cov AS (SELECT batch_id, count(*) AS n_records, count(l.record_id) AS n_labelled,
               count_if(coalesce(l.usable, false)) AS n_usable
        FROM pairs p LEFT JOIN lab l USING (record_id) GROUP BY batch_id)
SELECT batch_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_records AS BIGINT) AS n_records,
       CAST(n_labelled AS BIGINT) AS n_labelled, CAST(n_usable AS BIGINT) AS n_usable,
       n_labelled / n_records AS labelled_share
FROM rows JOIN cov USING (batch_id)"""


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay per UTC collection month: count, late count, median and largest lag."""
    # Copies of a record are identical, so the distinct over the three needed columns keeps
    # one row per record while shuffling only those columns.
    rec = tables.records(spark, tables_dir).select("record_id", "collected_at", "ingested_at").distinct()
    lag = (F.unix_micros("ingested_at") - F.unix_micros("collected_at")).alias("lag")
    counted = rec.select(fx.utc_month("collected_at").alias("month"), lag).groupBy("month", "lag").agg(F.count("*").alias("n"))
    sums = counted.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("lag") > 172_800_000_000, F.col("n"))), F.lit(0)).cast("bigint").alias("n_late"),
        F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("max_lag_s"),
    )
    medians = ranks.percentiles(counted, ["month"], "lag", [0.5]).select("month", (F.col("q")[0] / 1_000_000).alias("median_lag_s"))
    return sums.join(medians, "month").select("month", "n_records", "n_late", "median_lag_s", "max_lag_s")


LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM census_records),
l AS (SELECT CAST(date_trunc('month', collected_at AT TIME ZONE 'UTC') AS DATE) AS month,
             epoch_us(ingested_at) - epoch_us(collected_at) AS lag FROM d)
SELECT month, CAST(count(*) AS BIGINT) AS n_records, CAST(count_if(lag > 172800000000) AS BIGINT) AS n_late,
       quantile_cont(lag, 0.5) / 1000000 AS median_lag_s, CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_s
FROM l GROUP BY month"""


# ---------------------------------------------------------------- the combined report


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("schema_valid", T.BooleanType()),
        T.StructField("nulls_pct", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("outliers", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
        T.StructField("duplicates", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_features", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("report_time", T.TimestampType()),
    ]
)


def validation_report(
    spark: SparkSession, records: DataFrame, labels: DataFrame, contract: DataFrame, found: T.StructType | None = None
) -> DataFrame:
    """Contract verdict, null percentages, first outliers and duplicates in one row.

    ``found`` is the schema of the records' files, if ``records`` was read with another one.

    Each part is a small aggregate; only those aggregates reach the driver, and a failing
    step records its error while keeping the parts already computed.
    """
    report: dict = {
        "schema_valid": None,
        "nulls_pct": None,
        "outliers": None,
        "duplicates": None,
        "n_rows": None,
        "n_features": len(FEATURES),
        "error": None,
        "report_time": _dt.datetime.now(_dt.timezone.utc),
    }
    try:
        rules = K.load_rules(contract)
        cols_ok = all(r["type_ok"] for r in K.check_columns(spark, found or records.schema, rules).collect())
        report["schema_valid"] = None if cols_ok else False
        rows = records_with_income(records, labels)
        profiled = FEATURES + [LABEL]
        # One pass: row count, rows failing a rule, and null cells per column.
        first = rows.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(K.any_failure(rows, rules)).alias("_bad"),
            *[F.count_if(K.is_missing(rows, c)).alias(f"_n{i}") for i, c in enumerate(profiled)],
        ).first()
        n_rows = int(first["_rows"])
        report["n_rows"] = n_rows
        report["schema_valid"] = bool(cols_ok and first["_bad"] == 0)
        report["nulls_pct"] = {
            c: round_half_even(first[f"_n{i}"] * 100.0 / n_rows, 4)
            for i, c in enumerate(profiled)
            if first[f"_n{i}"] > 0
        }
        fence_list = P.fences(P.quartile_aggregate(records, [n for n, _, _ in P.numeric_columns(records.schema, RECORD_KEYS)]))
        firsts = P.first_outliers(P.iqr_outliers(records, fence_list), 50).collect()
        outl: dict[str, list[int]] = {}
        for r in sorted(firsts, key=lambda r: (r["column_name"], r["rank"])):
            outl.setdefault(r["column_name"], []).append(int(r["record_id"]))
        report["outliers"] = outl
        report["duplicates"] = int(P.duplicate_count(rows, profiled).first()["duplicates"])
    except Exception as exc:  # a failing step is reported, not raised
        report["error"] = f"{type(exc).__name__}: {exc}"
    return spark.createDataFrame([tuple(report[f.name] for f in REPORT_SCHEMA.fields)], REPORT_SCHEMA)


def round_half_even(x: float, places: int) -> float:
    """Decimal half-to-even rounding of a double, as Spark's bround does."""
    from decimal import ROUND_HALF_EVEN, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def write_report_json(report: DataFrame, path: str) -> None:
    """Write a report as JSON, keeping null fields."""
    report.coalesce(1).write.option("ignoreNullFields", "false").json(path)


def validate_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw tables into one report row and write it as JSON.

    A missing input returns a row with only ``error`` set, and nothing is written.
    """
    try:
        records = tables.records(spark, tables_dir)
        labels = tables.labels(spark, tables_dir)
        contract = tables.feature_contract(spark, tables_dir)
    except Exception as exc:
        row = {f.name: None for f in REPORT_SCHEMA.fields}
        row["error"] = f"missing input: {exc}".splitlines()[0]
        row["n_features"] = len(FEATURES)
        row["report_time"] = _dt.datetime.now(_dt.timezone.utc)
        return spark.createDataFrame([tuple(row[f.name] for f in REPORT_SCHEMA.fields)], REPORT_SCHEMA)
    report = validation_report(spark, records, labels, contract, tables.file_schema(spark, tables_dir, "census_records"))
    write_report_json(report, f"{run_dir(spark, 'validate_raw_tables', tables_dir)}/validation_report")
    return report


def label_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long labels lag behind record arrival, per UTC collection month.

    Labelled records only (distinct rows of both tables, inner join). delay: labelled_at minus
    ingested_at in whole seconds, negative when the label came first. Sizes how long a
    streaming label join must keep unmatched records.
    """
    rec = tables.records(spark, tables_dir).select("record_id", "collected_at", "ingested_at").distinct()
    lab = tables.labels(spark, tables_dir).select("record_id", "labelled_at").distinct()
    delay = (F.unix_seconds("labelled_at") - F.unix_seconds("ingested_at")).alias("delay")
    rows = rec.join(lab, "record_id").select(fx.utc_month("collected_at").alias("month"), delay)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_labelled"),
        F.count_if(F.col("delay") < 0).cast("bigint").alias("n_label_first"),
        F.percentile(F.col("delay").cast("double"), F.lit(0.5)).alias("median_delay_s"),
        F.max("delay").cast("bigint").alias("max_delay_s"),
    )


LABEL_DELAY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT record_id, collected_at, ingested_at FROM census_records),
l AS (SELECT DISTINCT record_id, labelled_at FROM census_labels),
d AS (SELECT CAST(date_trunc('month', r.collected_at AT TIME ZONE 'UTC') AS DATE) AS month,
             epoch(date_trunc('second', l.labelled_at)) - epoch(date_trunc('second', r.ingested_at)) AS delay
      FROM r JOIN l USING (record_id))
SELECT month, CAST(count(*) AS BIGINT) AS n_labelled, CAST(count_if(delay < 0) AS BIGINT) AS n_label_first,
       quantile_cont(delay, 0.5) AS median_delay_s, CAST(max(delay) AS BIGINT) AS max_delay_s
FROM d GROUP BY month"""
