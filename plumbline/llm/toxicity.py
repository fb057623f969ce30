"""Toxicity scores from a factorization machine over hashed terms.

A term is a word, or the beginning of one, reduced to a bucket by hashing. Besides a weight, every
term has a short vector; the dot product of two terms' vectors adds to the score where both stand
in one text. So the model learns that, say, an insult together with the mention of a group means
more than the two apart, which additive weights cannot.

The machine is fitted on a bounded sample of labelled documents and then scores every whole text
in Arrow batches. Spark counts the sample's terms and picks those that tell something about the
label; only these reach the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.words import Words, distinct, slices, split, texts_of

THRESHOLD = 0.3
#: Bound of the labelled sample that the machine is fitted on, for each of the two labels.
SAMPLE_PER_LABEL = 4000
BUCKETS = 1 << 18
#: Beginnings of words that count as terms, in bytes, besides whole words.
STEMS = (4, 5, 6, 7, 8)
#: A term that stands so often in a text counts as a further term.
REPEATS = (2, 3)
#: The machine knows every term that stands in this many sampled documents and whose share differs
#: between the two labels by this many standard errors, so that chance finds don't count.
LEAST_DOCUMENTS = 5
LEAST_ERRORS = 3.5
#: How much more a missed toxic document costs than a false alarm while fitting.
MISS_COST = 2.0
FACTORS = 4
ROUNDS = 60
_INNER = np.ones(256, bool)
_INNER[[*b" \t\n\v\f\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = False


def _trimmed(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end without the punctuation around them; signs alone become empty."""
    inner = np.flatnonzero(_INNER[w.data])
    if not len(inner):
        return w.start, w.start
    start = np.minimum(inner[np.minimum(np.searchsorted(inner, w.start), len(inner) - 1)], w.end)
    start = np.maximum(start, w.start)
    return start, np.maximum(inner[np.searchsorted(inner, w.end) - 1] + 1, start)


def term_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs of all terms, in order."""
    w = split(texts, lower=True)
    start, end = _trimmed(w)
    doc, keys = [w.doc], [w.prefix.hash(start, end)]
    for n in STEMS:
        longer = end - start > n
        doc.append(w.doc[longer])
        keys.append(w.prefix.hash(start[longer], start[longer] + n) + np.uint64(n))
    doc = np.concatenate(doc).astype(np.int64) * BUCKETS
    pairs, times = np.unique(doc + (np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    again = [pairs[times >= n] // BUCKETS * BUCKETS + (pairs[times >= n] * 40_503 + n * 7_919) % BUCKETS for n in REPEATS]
    pairs = distinct(np.concatenate([pairs, *again]))
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class Machine:
    """slot: a bucket's place among the known terms, or -1."""

    bias: float
    slot: np.ndarray
    weight: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        doc, bucket = term_buckets(texts)
        slot = self.slot[bucket]
        return _sigmoid(self._margin(doc[slot >= 0], slot[slot >= 0], len(texts))[0])

    def _margin(self, doc: np.ndarray, slot: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        v = self.factors[slot]
        sums = np.stack([np.bincount(doc, v[:, f], n) for f in range(v.shape[1])], 1)
        own = np.bincount(doc, (v * v).sum(1), n)
        return self.bias + np.bincount(doc, self.weight[slot], n) + 0.5 * ((sums**2).sum(1) - own), sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(terms: list[np.ndarray], toxic: np.ndarray, known: np.ndarray, toxic_share: float) -> Machine:
    """Fit on the distinct known terms of sampled documents by full-batch Adam on log loss.

    ``terms`` holds places in ``known``, the buckets of the terms. ``toxic_share`` is the weight of
    all toxic documents together, so a text without known terms scores about that. Without
    documents of both labels every text scores 0.
    """
    n, positive = len(toxic), int(toxic.sum())
    slot = np.full(BUCKETS, -1, np.int32)
    if positive in (0, n):
        return Machine(-30.0, slot, np.zeros(1), np.zeros((1, FACTORS)))
    slot[known] = np.arange(len(known))
    doc, at = np.repeat(np.arange(n, dtype=np.int32), [len(t) for t in terms]), np.concatenate(terms)

    size = max(1, len(known))
    parameters = [np.zeros(1), np.zeros(size), np.random.default_rng(7).normal(0, 0.02, (size, FACTORS))]
    first, second = [np.zeros_like(x) for x in parameters], [np.zeros_like(x) for x in parameters]
    share = np.where(toxic == 1, toxic_share / positive, (1 - toxic_share) / (n - positive))
    for step in range(1, ROUNDS + 1):
        machine = Machine(float(parameters[0][0]), slot, parameters[1], parameters[2])
        margin, sums = machine._margin(doc, at, n)
        slope = share * (_sigmoid(margin) - toxic)
        each, v = slope[doc], parameters[2]
        gradients = [np.array([slope.sum()]), np.bincount(at, each, size) + 1e-4 * parameters[1],
                     np.stack([np.bincount(at, each * (sums[doc, f] - v[at, f]), size) for f in range(FACTORS)], 1) + 1e-3 * v]
        for x, g, m, s in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return Machine(float(parameters[0][0]), slot, parameters[1].astype(np.float32), parameters[2].astype(np.float32))


def telling_terms(sample: DataFrame) -> np.ndarray:
    """The buckets of all terms that tell the labels apart, in order; ``sample`` has toxic and terms.

    Spark counts the documents of each term; at most BUCKETS counts can be left.
    """
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    if not positive or not negative:
        return np.empty(0, np.int64)
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("seen"), F.sum("toxic").alias("seen_toxic"))
    p = (F.col("seen_toxic") + 0.5) / (positive + 1)
    q = (F.col("seen") - F.col("seen_toxic") + 0.5) / (negative + 1)
    tells = F.abs(p - q) / F.sqrt(p / positive + q / negative) >= LEAST_ERRORS
    return np.sort(counts.filter((F.col("seen") >= LEAST_DOCUMENTS) & tells).select("term").toArrow()["term"].to_numpy())


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> Machine:
    """Fit on at most about ``sample_per_label`` documents of each label, drawn by a hash of the id.

    Rows of ``labels`` without an id or a toxic value are left out.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    counts = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    draw = F.xxhash64(F.lit(11), "doc_id").bitwiseAND(F.lit((1 << 31) - 1)) / float(1 << 31)
    wanted = F.when(F.col("toxic") == 1, sample_per_label / max(1, counts.get(1, 0))).otherwise(sample_per_label / max(1, counts.get(0, 0)))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in slices(texts):
                doc, bucket = term_buckets(texts[a:b])
                cut = np.searchsorted(doc, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(cut, bucket.astype(np.int32))], ["toxic", "terms"])

    # the sample is bounded by sample_per_label, so every executor can hold its ids
    drawn = F.broadcast(usable.filter(draw < wanted))
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select("toxic", "text").mapInArrow(terms_of, "toxic int, terms array<int>")
    sample = tables.written(sample, "toxicity-sample")
    known = telling_terms(sample)

    def known_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.flatnonzero(np.isin(known, t.values.to_numpy(), assume_unique=True)).astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.binary())], ["toxic", "terms"])

    rows = sample.mapInArrow(known_of, "toxic int, terms binary").toArrow()
    # in a fixed order, so that reruns give the same machine
    found = sorted(zip(rows["toxic"].to_pylist(), rows["terms"].to_pylist()))
    return fit([np.frombuffer(t, np.int32) for _, t in found], np.array([y for y, _ in found], np.float64), known,
               MISS_COST * counts.get(1, 0) / max(1.0, MISS_COST * counts.get(1, 0) + counts.get(0, 0)))


def score(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with score (0 to 1) and predicted (1 from ``threshold`` on).

    Only the text counts. Null and empty texts get the score of a text without known terms.
    Repeated rows score alike; an empty table gives no rows. Columns named like the added ones
    are replaced, all others stay.
    """
    scored = _with_score(docs.drop("score", "predicted"), machine, "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _with_score(docs: DataFrame, machine: Machine, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for a, b in slices(texts):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(texts[a:b]), pa.float64())], [*part.schema.names, name])

    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, `{name}` double")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole documents table; held-out rows' labels have no part in them."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text")
    machine = train(docs, tables.read(spark, tables_dir, "labels").filter(~held_out()))
    return score(docs, machine).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the machine doesn't reject, columns unchanged.

    It learns from all ``labels``. Texts that look no more toxic than one without known terms stay,
    null and empty ones included, however many of the labelled documents are toxic. Repeated rows
    stay or go together; an empty table stays empty.
    """
    name = "_toxicity"
    while name in docs.columns:
        name = f"_{name}"
    machine = train(docs, labels)
    without_terms = float(machine.score([b""])[0]) + 1e-9
    return _with_score(docs, machine, name).filter((F.col(name) < threshold) | (F.col(name) <= without_terms)).drop(name)
