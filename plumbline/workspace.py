"""Where jobs put the tables, models and reports they write, and when they can reuse them.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir`` (the same
place Spark keeps reliable checkpoints), so written tables survive the loss of any executor
and cut long lineages. When a session names no such folder, the session's warehouse folder
(also shared storage on a cluster) is used and made the context's checkpoint folder.

A stage that writes tables (cleaning, features, training) records a fingerprint of its
inputs next to its outputs once it has finished. A later call with the same fingerprint
reuses the outputs instead of recomputing them, as a pipeline tool reuses stage outputs; any
change of input files, parameters or library code gives a new fingerprint and a rerun.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_shared"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Stable folder for one job over one set of input tables."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/plumbline/{tag}/{job}"


def run_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A fresh folder for one run of a job; runs never write over each other."""
    return f"{job_dir(spark, job, tables_dir)}/run-{uuid.uuid4().hex[:12]}"


def _library_digest() -> str:
    pkg = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for base, _, files in sorted(os.walk(pkg)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(base, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()


_LIBRARY_DIGEST = _library_digest()


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """File count, total size and a checksum of every file's path, size and modification time.

    Computed by Spark over the file listing (no file content is read), in one aggregate.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files"),
    ).first()
    return f"{row['n']}:{row['bytes']}:{row['files']}"


def fingerprint(*parts: str) -> str:
    h = hashlib.sha1(_LIBRARY_DIGEST.encode())
    for p in parts:
        h.update(b"\x00")
        h.update(p.encode())
    return h.hexdigest()


def reuse_or_run(spark: SparkSession, job_root: str, key: str, run: Callable[[str], None]) -> str:
    """The output folder of a finished run of a job for ``key``, running it if there is none.

    ``run`` receives a fresh folder and writes its outputs there. Once it has finished, a
    marker named after the key records the folder; nothing is ever written over. A folder that is
    gone counts as not finished.
    """
    marker = f"{job_root}/_done/{key}"
    try:
        recorded = [r.value for r in spark.read.text(marker).collect()]
    except AnalysisException:
        recorded = []
    for folder in recorded:
        try:
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            return folder
        except AnalysisException:
            continue
    out = f"{job_root}/run-{uuid.uuid4().hex[:12]}"
    run(out)
    spark.createDataFrame([(out,)], "value string").coalesce(1).write.mode("append").text(marker)
    return out


def write_by_split(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows partitioned by ``split``.

    Each task keeps a file open for either split. With one file at a time, Spark would sort all rows of
    the task by split first, and spill them to disk where they are many. It also goes over to sorting
    once the allowed number of files is reached, so one more than the two is allowed.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    previous = conf.get(key)
    conf.set(key, str(max(int(previous), 3)))
    try:
        rows.write.mode(mode).partitionBy("split").parquet(path)
    finally:
        conf.set(key, previous)
