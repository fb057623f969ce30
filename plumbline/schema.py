"""Column roles and fixed schemas of the census workload."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 feature columns of a survey record, in raw-schema order.
FEATURES = [
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
]

STRING_FEATURES = [
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
]

NUMERIC_FEATURES = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

# Columns of census_records that identify a record or its delivery; never features.
RECORD_KEYS = ["record_id", "enumerator_id", "batch_id", "collected_at", "ingested_at"]

# Feature roles of the encoded matrix.
SCALED = ["age", "hours_per_week"]
LOGGED = ["capital_gain", "capital_loss"]
ORDINAL = ["workclass", "occupation", "marital_status", "relationship", "race", "sex", "native_country"]
TARGET_ENCODED = ["education"]
# Fixed order of the 12 encoded doubles.
ENCODED = SCALED + LOGGED + ORDINAL + TARGET_ENCODED

LABEL = "income"
NEGATIVE = "<=50K"
POSITIVE = ">50K"
CLASSES = [NEGATIVE, POSITIVE]

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_D = T.DoubleType()

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", _L),
        T.StructField("enumerator_id", _L),
        T.StructField("batch_id", _L),
        T.StructField("collected_at", _TS),
        T.StructField("ingested_at", _TS),
        T.StructField("age", _L),
        T.StructField("workclass", _S),
        T.StructField("fnlwgt", _L),
        T.StructField("education", _S),
        T.StructField("education_num", _L),
        T.StructField("marital_status", _S),
        T.StructField("occupation", _S),
        T.StructField("relationship", _S),
        T.StructField("race", _S),
        T.StructField("sex", _S),
        T.StructField("capital_gain", _L),
        T.StructField("capital_loss", _L),
        T.StructField("hours_per_week", _L),
        T.StructField("native_country", _S),
    ]
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", _L),
        T.StructField("income", _S),
        T.StructField("labelled_at", _TS),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", _L),
        T.StructField("run_id", _L),
        T.StructField("model_name", _S),
        T.StructField("predicted", _S),
        T.StructField("score", _D),
        T.StructField("scored_at", _TS),
    ]
)

REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", _L),
        T.StructField("run_id", _L),
        T.StructField("model_name", _S),
        T.StructField("written_at", _TS),
        T.StructField("body", _S),
    ]
)

CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", _S),
        T.StructField("data_type", _S),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("rule", _S),
        T.StructField("lower", _D),
        T.StructField("upper", _D),
        T.StructField("role", _S),
        T.StructField("position", T.IntegerType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("model_name", _S),
        T.StructField("estimator", _S),
        T.StructField("feature_columns", T.ArrayType(_S)),
        T.StructField("active", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "census_records": RECORDS_SCHEMA,
    "census_labels": LABELS_SCHEMA,
    "model_predictions": PREDICTIONS_SCHEMA,
    "metric_reports": REPORTS_SCHEMA,
    "feature_contract": CONTRACT_SCHEMA,
    "model_catalog": CATALOG_SCHEMA,
}
