"""Exact top-k search of vectors by tiled matrix products.

Queries are dealt to tiles and candidates to shards of bounded size. Each pair of a tile and a
shard is one matrix product in one task, which keeps only the best of every query; the short lists
are then merged in a tree, a bounded number of lists at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import tables

K = 10
SCALE = 1024
TILE_ROWS = 2048
SHARD_ROWS = 8192
#: Lists merged at a time.
FAN_IN = 64


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector, each component turned into floor(scale * x).

    Null vectors and those that hold a null or non-finite component are left out.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple]:
    """The k best rows of every query: highest inner product first, then smallest id."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float64 if bound < 2**53 else np.int64  # products of doubles are exact below 2**53
    by_id = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[by_id].astype(kind), row_ids[by_id]
    for a in range(0, len(queries), 256):
        scores = (queries[a : a + 256].astype(kind) @ rows.T).astype(np.int64)
        for own, found in zip(query_ids[a : a + 256], scores):
            others = np.flatnonzero(row_ids != own)
            found = found[others]
            if len(found) > k:  # all that reach the k-th highest score, ties included
                near = np.flatnonzero(found >= np.partition(found, -k)[-k])
                others, found = others[near], found[near]
            order = np.argsort(-found, kind="stable")[:k]
            yield from zip([own] * len(order), row_ids[others[order]], found[order])


def nearest(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (whole numbers). Queries are the rows that ``is_query``
    marks; every other row is a candidate. Ties go to the smaller vec_id. A query with fewer than k
    candidates gets all of them. Only vectors of equal length are compared, and rows that share an
    id are never compared with each other. An empty table gives no rows.
    """
    sized = vectors.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("is_query"))
    counts = sized.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    tiles, shards = -(-counts.queries // TILE_ROWS) or 1, -(-counts.rows // SHARD_ROWS) or 1
    spread, zero = F.xxhash64("vec_id"), F.lit(0).cast("long")

    def dealt(rows: DataFrame, is_query: bool, tile: Column, shard: Column) -> DataFrame:
        placed = rows.select(F.size("vector").alias("length"), tile.alias("tile"), "vec_id", "vector")
        return placed.select("length", "tile", shard.alias("shard"), F.lit(is_query).alias("is_query"), "vec_id", "vector")

    every_tile, every_shard = (F.explode(F.sequence(zero, F.lit(n - 1).cast("long"))) for n in (tiles, shards))
    parts = dealt(sized.filter("is_query"), True, F.pmod(spread, F.lit(tiles)), every_shard).unionAll(
        dealt(sized, False, every_tile, F.pmod(F.xxhash64("vec_id"), F.lit(shards))))

    def product(part: pa.Table) -> pa.Table:
        flat = np.asarray(part["vector"].combine_chunks().flatten(), np.int64)
        vectors, ids = flat.reshape(part.num_rows, -1 if len(flat) else 0), np.asarray(part["vec_id"])
        query = np.asarray(part["is_query"])
        found = list(_best(vectors[query], ids[query], vectors[~query], ids[~query], k))
        q, v, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "part": pa.repeat(part["shard"][0], len(q)), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.int64())})

    lists = parts.groupBy("length", "tile", "shard").applyInArrow(product, "query_id long, part long, vec_id long, score long")
    lists = lists.select("query_id", "part", F.struct((-F.col("score")).alias("minus"), "vec_id").alias("hit"))
    while True:
        shards = -(-shards // FAN_IN)
        merged = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(F.slice(F.sort_array(F.collect_list("hit")), 1, k).alias("hits"))
        if shards == 1:
            break
        lists = merged.select("query_id", "part", F.explode("hits").alias("hit"))
    return merged.select("query_id", F.posexplode("hits").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector, among the whole embeddings table."""
    return nearest(whole_vectors(tables.read(spark, tables_dir, "embeddings")), F.col("vec_id") % 100 == 0)
