"""Near duplicates of documents by one-permutation MinHash with star-shaped candidate edges.

Every document becomes the set of its word shingles. One hash function gives the whole signature:
each bin keeps the least hash that falls into it, and empty bins borrow from others. Bands of the
signature are buckets. A bucket's documents are not paired with each other but only with its
centres: the document that shares most buckets with others, and the one with the smallest id. So
candidate pairs grow with the number of documents, also where thousands are alike. Each pair is
then confirmed on the full sets, and the confirmed links are joined to components.

Two documents can be alike without being alike to a centre, as in a large family on one template.
So where a bucket still holds more than one component, its documents are compared once more by
their rarest shingles: sets that are similar enough must share one of those, and what a whole
family has in common is not among them.

Documents with equal sets are one class from the start; only one of them goes through the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.words import WORD_BASE, Prefix, mix, powers, slices, split, texts_of

SHINGLE_WORDS = 3
#: Documents are linked when their sets' similarity reaches this many hundredths.
SIMILARITY = 85
#: At a similarity of 0.85, a pair shares none of 24 bands of 5 rows once in a million times.
BANDS = 24
ROWS = 5
BINS = BANDS * ROWS


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text, hash) pairs in order.

    A text with fewer words than a shingle has its whole word sequence as its only one.
    """
    w = split(texts, lower=True)
    n = np.diff(w.first)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + w.first[doc]
    hashes = Prefix(w.hashes(), WORD_BASE).hash(start, np.minimum(start + width, w.first[doc + 1]))
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def signatures(doc: np.ndarray, hashes: np.ndarray, n: int, bins: int = BINS) -> np.ndarray:
    """One-permutation MinHash of every set: the least hash in each of ``bins`` ranges of buckets.

    Empty bins borrow by optimal densification: bin i of every set tries the same random sequence
    of other bins and copies the first that isn't empty. Rows of empty sets stay all ones.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    spread = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    out = np.full(n * bins, empty)
    np.minimum.at(out, doc * bins + (spread % np.uint64(bins)).astype(np.int64), spread // np.uint64(bins))
    own = out.reshape(n, bins)
    out = own.copy()
    filled = (own != empty).any(1)
    for attempt in range(1, 100_000):
        text, at = np.nonzero((out == empty) & filled[:, None])
        if not len(text):
            break
        out[text, at] = own[text, (mix(at.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)]
    return out


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _described(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, two fingerprints of the whole set and the band buckets of each text."""
    step = powers(WORD_BASE, ROWS + 1)[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in slices(texts):
                doc, hashes = shingle_sets(texts[a:b], width)
                first = np.searchsorted(doc, np.arange(b - a + 1))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (hashes, mix(hashes))]
                bands = (signatures(doc, hashes, b - a).reshape(b - a, BANDS, ROWS) * step).sum(2)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(a, b - a), "n_shingles": pa.array(np.diff(first)),
                    **{f"set_{i}": _signed(x[first[1:]] - x[first[:-1]]) for i, x in enumerate(sums)},
                    "buckets": pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * BANDS), _signed(bands.ravel()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_0 long, set_1 long, buckets array<long>")


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """bucket, doc_id and n, the bucket's size, where class representatives share a bucket."""
    placed = classes.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    return placed.join(shared, "bucket")


def _star_edges(members: DataFrame) -> DataFrame:
    """Pairs (centre, member) of documents that share a bucket."""
    central = members.groupBy("doc_id").agg(F.sum("n").alias("central"))
    ranked = members.join(central, "doc_id")
    centres = ranked.groupBy("bucket").agg(
        F.max(F.struct("central", (-F.col("doc_id")).alias("minus_id"))).alias("most"), F.min("doc_id").alias("least")
    ).select("bucket", F.explode(F.array_distinct(F.array(-F.col("most.minus_id"), F.col("least")))).alias("centre"))
    return members.join(centres, "bucket").filter("doc_id <> centre").select("centre", F.col("doc_id").alias("member")).distinct()


def _unsettled(members: DataFrame, joined: DataFrame) -> DataFrame:
    """doc_id and component of the documents in buckets that hold more than one component."""
    placed = members.join(joined, "doc_id", "left").select("bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    return placed.join(mixed.select("bucket"), "bucket", "left_semi").select("doc_id", "component").distinct()


def _rare_edges(unsettled: DataFrame, texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """Pairs (centre, member) of different components that can be similar enough; none is left out.

    Every set is put in the same order, rarest shingles first. If the first shingle that two sets
    share has ``place`` others before it in one of them, they share at most its size less ``place``.
    So each place has a ``reach``, the largest size of another set that it can still match.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(2))
            for a, b in slices(texts):
                doc, hashes = shingle_sets(texts[a:b], width)
                own = batch.slice(a, b - a).select([0, 1]).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.bincount(doc)[doc]), _signed(hashes)], ["doc_id", "component", "size", "shingle"])

    shingles = tables.written(unsettled.join(texts, "doc_id").select("doc_id", "component", "text").mapInArrow(run, "doc_id long, component long, size long, shingle long"), "unsettled-shingles")
    weight = unsettled.groupBy("component").agg(F.count("*").alias("weight"))
    common = shingles.groupBy("shingle", "component").agg(F.count("*").alias("n")).join(weight, "component").groupBy("shingle").agg(
        F.sum("n").alias("n"), F.count("*").alias("components"), F.max(F.struct("weight", "component"))["component"].alias("main")).filter("n > 1")
    of_doc = Window.partitionBy("doc_id")
    place = F.col("size") - F.count("*").over(of_doc) + F.row_number().over(of_doc.orderBy("n", "shingle")) - 1  # those of one document only come first
    placed = shingles.join(common, "shingle").withColumn("place", place).withColumn("reach", F.floor((100 * F.col("size") - (100 + similarity) * F.col("place")) / similarity))
    placed = tables.written(
        placed.filter((F.col("components") > 1) & (100 * F.col("reach") >= similarity * F.col("size")))
        .select("shingle", "doc_id", "component", "size", "reach", (F.col("component") == F.col("main")).alias("in_main")), "rare-shingles")

    # the smaller set of a pair reaches at least its own size; two documents of the main component need no link
    small, other = placed.filter("reach >= size").alias("a"), placed.alias("b")
    fits = F.expr("a.shingle = b.shingle AND b.size BETWEEN a.size AND a.reach AND a.size <= b.reach AND a.component <> b.component")
    found = small.filter("NOT in_main").join(other, fits).unionAll(small.filter("in_main").join(other.filter("NOT in_main"), fits))
    return found.select(F.least("a.doc_id", "b.doc_id").alias("centre"), F.greatest("a.doc_id", "b.doc_id").alias("member")).distinct()


def _confirmed(edges: DataFrame, texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """The edges whose full shingle sets are similar enough."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    pairs = edges.join(side("member"), "member").join(side("centre"), "centre")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre_set = None, np.empty(0, np.uint64)
        for batch in batches:
            similar = []
            for centre, one, other in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if centre != last:
                    last, centre_set = centre, shingle_sets([one.as_py().encode()], width)[1]
                own = shingle_sets([other.as_py().encode()], width)[1]
                both = len(np.intersect1d(own, centre_set, assume_unique=True))
                similar.append(100 * both >= similarity * (len(own) + len(centre_set) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(similar, pa.bool_()))

    return pairs.select("centre", "member", "centre_text", "member_text").mapInArrow(run, "u long, v long")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (u, v): doc_id and component_id, its smallest id.

    Alternates two steps until nothing changes: every id links its larger neighbours, then its
    smaller ones, to the smallest id it knows. Each step is a grouped minimum and a join.
    """
    edges, before = edges.filter("u <> v"), None
    while True:
        both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u <> v")
        edges = tables.written(smaller.unionAll(least.select("u", F.col("least").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        before = now


def mark_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when they share at least ``similarity`` hundredths of the union of their
    shingles; component_id is the smallest doc_id reachable over links. Letters A to Z count as
    lower case. Null, empty and blank texts have no shingles and no links. A document without id is
    its own component, without an id. Rows that repeat an id are one document. An empty table gives
    no rows.
    """
    described = tables.written(_described(docs, width), "signatures")
    linked = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set = ["n_shingles", "set_0", "set_1"]
    classes = linked.groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    # equal sets have equal buckets, so any member's do
    representatives = linked.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = tables.written(_shared_buckets(representatives), "shared-buckets")
    edges = tables.written(_star_edges(members), "candidate-edges")
    ends = members.select("doc_id").distinct()
    texts = tables.written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ends, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    joined = components(tables.written(_confirmed(edges, texts, width, similarity), "confirmed-links"))
    unsettled = tables.written(_unsettled(members, joined), "unsettled")
    if not unsettled.isEmpty():
        rare = tables.written(_rare_edges(unsettled, texts, width, similarity), "rare-edges")
        more = _confirmed(rare, texts, width, similarity)
        joined = components(tables.written(joined.select(F.col("doc_id").alias("u"), F.col("component_id").alias("v")).unionAll(more), "all-links"))
    joined = joined.withColumnRenamed("doc_id", "class_id")
    named = classes.join(joined, "class_id", "left").select(*same_set, F.coalesce("component_id", "class_id").alias("component_id"))
    named = tables.written(named, "components")  # a plain join with it can split a set that very many documents have
    return (
        described.select("doc_id", *same_set).join(named, same_set, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_copies(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """One document of each group of near duplicates, columns unchanged.

    Rows are told apart by a hash of id and text, so every distinct text counts, also where an id
    repeats or is null; which one of a group stays depends on that hash alone. Rows that repeat an
    id together with its text stay or go together. Texts without words stay; an empty table stays
    empty.
    """
    key = F.xxhash64("doc_id", "text")
    copies = mark_near_copies(docs.select(key.alias("doc_id"), "text"), width, similarity).filter("NOT kept").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies.distinct(), key == copies["_copy"], "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    return mark_near_copies(tables.documents(spark, tables_dir))
