"""Streaming versions of ingest and monitoring.

Every job reads a folder of arriving Parquet files with a declared schema, keeps its progress
and state in a checkpoint folder, and writes to an exactly-once sink:

* ``ingest_records``: de-duplicates by record_id (state keyed by record_id) and appends each
  record once to a Parquet table (the file sink's log makes appends exactly-once);
* ``attach_labels``: stream-stream inner join of de-duplicated records and labels, so each
  matched record is emitted once whichever side arrives first;
* ``quality_counts`` and ``prediction_monitor``: running aggregates whose full result table
  (one row per day, or per model and hour) replaces the sink table after each micro-batch.

No job drops data by age. De-duplication and join state therefore grow with the number of
distinct keys. Jobs keep it in RocksDB, on local disk and in checkpoints instead of executor
memory, unless the session names another provider in
``spark.sql.streaming.stateStore.providerClass``.

State is split into as many partitions as the cluster has task slots (the context's default
parallelism) unless a count is given; the count is fixed in the checkpoint when a query first
starts, so it is chosen for the cluster rather than inherited from batch shuffle settings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline import functions as fx
from plumbline.operators import contracts as K
from plumbline.operators.clean import null_sentinels
from plumbline.operators.features import FittedTransform
from plumbline.operators.models import ModelSpec, score
from plumbline.schema import FEATURES, LABELS_SCHEMA, PREDICTIONS_SCHEMA, RECORDS_SCHEMA, STRING_FEATURES

#: State on disk. Its rows aren't counted, which would take a lookup for every write, and a checkpoint holds changes only.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LATE_AFTER_MICROS = 2 * 86_400_000_000  # arrival more than 2 days after collection


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(
    spark: SparkSession, writer, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query (processing everything available, then stopping) and wait for it."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    key = "spark.sql.shuffle.partitions"
    settings = STATE_SETTINGS | {key: str(state_partitions or max(spark.sparkContext.defaultParallelism, 1))}
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        if name == key or previous[name] is None:  # a session's own choice of a state store stays
            spark.conf.set(name, value)
    try:
        q = writer.start()
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    q.awaitTermination()
    return q


# ----------------------------------------------------------------------------- ingest


def ingest_records_stream(records: DataFrame) -> DataFrame:
    """Each record_id once; re-delivered copies are identical, so any copy serves."""
    return records.dropDuplicates(["record_id"])


def ingest_records(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    stream = ingest_records_stream(read_stream(spark, landing, RECORDS_SCHEMA, files_per_batch))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    return _run(spark, writer.outputMode("append"))


# ----------------------------------------------------------------------------- labels


def attach_labels_stream(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner stream-stream join on record_id; of a record's matches the first is emitted.

    Every record and label is kept in state for partners that arrive later, so a match is found
    whatever the order and however late a label is. Matches are de-duplicated instead of both
    inputs: copies are few, and one set of keys is kept instead of two.
    """
    rec = records.select("record_id", "collected_at", "ingested_at")
    lab = labels.select(F.col("record_id").alias("label_record_id"), "labelled_at", fx.normalize_label("income").alias("income"))
    joined = rec.join(lab, rec["record_id"] == lab["label_record_id"], "inner")
    return joined.select("record_id", "collected_at", "ingested_at", "labelled_at", "income").dropDuplicates(["record_id"])


def attach_labels(
    spark: SparkSession,
    records_landing: str,
    labels_landing: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    stream = attach_labels_stream(
        read_stream(spark, records_landing, RECORDS_SCHEMA, files_per_batch),
        read_stream(spark, labels_landing, LABELS_SCHEMA, files_per_batch),
    )
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    return _run(spark, writer.outputMode("append"))


# ----------------------------------------------------------------------------- scoring


def score_records_stream(records: DataFrame, fitted: FittedTransform, spec: ModelSpec, model: PipelineModel) -> DataFrame:
    """One prediction for each record_id, from its 14 features alone.

    Copies of a record are dropped by key, however late they come; encoding and scoring then touch
    each record on its own, so how arrivals fall into batches changes nothing.
    """
    times = ["record_id", "collected_at", "ingested_at"]
    rows = null_sentinels(records.dropDuplicates(["record_id"]).select(*times, *FEATURES), STRING_FEATURES)
    return score(spec, model, fitted.transform(rows, keep=times), keep=times)


def score_records(
    spark: SparkSession, landing: str, fitted: FittedTransform, spec: ModelSpec, model: PipelineModel, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    stream = score_records_stream(read_stream(spark, landing, RECORDS_SCHEMA, files_per_batch), fitted, spec, model)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    return _run(spark, writer.outputMode("append"))


# ----------------------------------------------------------------------------- running aggregates


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        # The complete result table is small (one row per key); each epoch replaces it.
        batch.write.mode("overwrite").parquet(path)

    return write


def quality_counts_stream(records: DataFrame, rules: list[K.ColumnRule]) -> DataFrame:
    """Running per-arrival-day counts of rows, sentinels, null cells, rule rows and late rows."""
    sentinels = sum((F.coalesce(F.col(c) == F.lit("?"), F.lit(False)).cast("long") for c in STRING_FEATURES), F.lit(0))
    nulls = sum((F.col(c).isNull().cast("long") for c in FEATURES), F.lit(0))
    flagged = records.select(
        fx.utc_date("ingested_at").alias("ingest_date"),
        sentinels.alias("_s"),
        nulls.alias("_n"),
        K.any_bound_failure(records, rules).alias("_r"),
        (F.unix_micros("ingested_at") - F.unix_micros("collected_at") > F.lit(LATE_AFTER_MICROS)).alias("_late"),
    )
    return flagged.groupBy("ingest_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("_s").cast("bigint").alias("n_sentinel"),
        F.sum("_n").cast("bigint").alias("n_null_cells"),
        F.count_if("_r").cast("bigint").alias("n_rule_rows"),
        F.count_if("_late").cast("bigint").alias("n_late"),
    )


def quality_counts(
    spark: SparkSession,
    landing: str,
    rules: list[K.ColumnRule],
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    stream = quality_counts_stream(read_stream(spark, landing, RECORDS_SCHEMA, files_per_batch), rules)
    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(sink))
    )
    return _run(spark, writer)


def prediction_monitor_stream(predictions: DataFrame) -> DataFrame:
    """Running volume, null scores, mean score and positive share per model and UTC hour.

    Rows equal in (run_id, model_name, record_id) are exact copies, so de-duplication keeps
    state only for those three key columns instead of whole rows.
    """
    dedup = predictions.dropDuplicates(["run_id", "model_name", "record_id"])
    return (
        dedup.select(
            "model_name",
            fx.utc_hour("scored_at").alias("hour"),
            "score",
            (F.col("predicted") == F.lit(">50K")).cast("long").alias("_pos"),
        )
        .groupBy("model_name", "hour")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(F.col("score").isNull()).cast("bigint").alias("n_null_score"),
            F.avg("score").alias("mean_score"),
            F.avg("_pos").alias("positive_share"),
        )
    )


def prediction_monitor(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    stream = prediction_monitor_stream(read_stream(spark, landing, PREDICTIONS_SCHEMA, files_per_batch))
    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(sink))
    )
    return _run(spark, writer)
