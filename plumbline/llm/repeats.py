"""Passages that occur more than once in a corpus, found by seed and extend.

Winnowing picks some short word sequences of every document as anchors, such that any repeated
passage of the threshold length has one at the same place in each of its occurrences. Documents
meet on equal anchors. An anchor is extended both ways at once: occurrences that agree on all the
words a threshold-long passage around the anchor can hold are repeats as a whole. Where only part
of the surroundings agrees, the passages around the anchor are compared one by one, once for each
kind of surroundings. So the work grows with the number of different surroundings, never with
pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.words import WORD_BASE, Prefix, Words, distinct, slices, split, texts_of

#: Shortest repeated passage that is removed, in words.
PASSAGE_WORDS = 35
#: Words of an anchor. Shorter ones are fewer but more often equal by chance.
ANCHOR_WORDS = 10


class Passages:
    """All passages of ``length`` words in some texts, each with its anchor."""

    def __init__(self, texts: list[bytes], length: int):
        self.words: Words = split(texts)
        self.length = length
        self.prefix = Prefix(self.words.hashes(), WORD_BASE)
        w, n = self.words, len(self.words.start)
        start = np.arange(max(0, n - length + 1))
        self.start = start[w.doc[start] == w.doc[start + length - 1]]
        if len(self.start):
            at = np.arange(n - ANCHOR_WORDS + 1)
            self.anchors = self.prefix.hash(at, at + ANCHOR_WORDS)
            inside = np.lib.stride_tricks.sliding_window_view(self.anchors, length - ANCHOR_WORDS + 1)
            self.anchor = np.concatenate([s + inside[s].argmin(1) for s in np.array_split(self.start, len(self.start) // 100_000 + 1)])
        else:
            self.anchors, self.anchor = np.empty(0, np.uint64), self.start

    def around(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that passages with an anchor can hold, within its document."""
        w = self.words
        return (np.maximum(anchor - (self.length - ANCHOR_WORDS), w.first[w.doc[anchor]]),
                np.minimum(anchor + self.length, w.first[w.doc[anchor] + 1]))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own; rows that repeat id and text share it."""
    return tables.texts(docs).withColumn("doc_key", F.xxhash64("doc_id", "text"))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = texts_of(batch.column(1)), np.asarray(batch.column(0))
            for a, b in slices(texts):
                p = Passages(texts[a:b], length)
                at = distinct(p.anchor)
                low, high = p.around(at)
                doc = p.words.doc[at]
                yield pa.RecordBatch.from_pydict({
                    "doc_key": pa.array(keys[a:b][doc]), "at": pa.array((at - p.words.first[doc]).astype(np.int32)), "anchor": _signed(p.anchors[at]),
                    # where the anchor stands in its surroundings matters too
                    "around": _signed(p.prefix.hash(low, high) + (at - low).astype(np.uint64))})

    return docs.select("doc_key", "text").mapInArrow(run, "doc_key long, at int, anchor long, around long")


def _marks(anchors: DataFrame) -> DataFrame:
    """Per document, anchors whose surroundings repeat (whole) and those to look into (part)."""
    place = F.struct("doc_key", "at")
    kinds = anchors.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    repeated = kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).filter("total > 1").select("anchor", "kinds")
    known = tables.written(kinds.join(repeated, "anchor").select("anchor", "around", "n", "kinds", "first"), "repeated-anchors")
    marked = anchors.join(known, ["anchor", "around"]).select(
        "doc_key", "at", (F.col("n") > 1).alias("whole"), ((F.col("kinds") > 1) & (place == F.col("first"))).alias("part"))
    return marked.filter("whole OR part").groupBy("doc_key").agg(
        F.collect_set(F.when(F.col("whole"), F.col("at"))).alias("whole"), F.collect_set(F.when(F.col("part"), F.col("at"))).alias("part"))


def _partial_repeats(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """Per document, the starts of repeated passages around anchors that are to be looked into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys, part = texts_of(batch.column(1)), np.asarray(batch.column(0)), batch.column(2)
            for a, b in slices(texts):
                p = Passages(texts[a:b], length)
                wanted = np.zeros(len(p.words.start) + 1, bool)
                for i in range(a, b):
                    wanted[np.asarray(part[i].values) + p.words.first[i - a]] = True
                chosen = wanted[p.anchor]
                start, anchor = p.start[chosen], p.anchor[chosen]
                doc = p.words.doc[start]
                yield pa.RecordBatch.from_pydict({
                    "doc_key": pa.array(keys[a:b][doc]), "start": pa.array((start - p.words.first[doc]).astype(np.int32)),
                    "anchor": _signed(p.anchors[anchor]), "passage": _signed(p.prefix.hash(start, start + length))})

    wanted = marks.filter(F.size("part") > 0).select("doc_key", "part")
    passages = docs.select("doc_key", "text").join(wanted, "doc_key").mapInArrow(run, "doc_key long, start int, anchor long, passage long")
    passages = tables.written(passages, "passages")
    repeated = passages.groupBy("anchor", "passage").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return passages.join(repeated, ["anchor", "passage"], "left_semi").groupBy("doc_key").agg(F.collect_set("start").alias("starts"))


def without_repeats(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Return doc_id, text (the words that stay, joined by one space), n_words and n_removed.

    Every word of a passage of ``length`` words that starts anywhere else too, in the same document
    or another, is removed, all occurrences alike. Words are runs of characters other than ASCII
    white space. Null, empty and blank texts have no words; texts shorter than ``length`` stay.
    Rows that repeat a text are repeats of each other. An empty table gives no rows.
    """
    keyed = _keyed(docs)
    marks = tables.written(_marks(tables.written(_anchors(keyed, length), "anchors")), "marks")
    partial = tables.written(_partial_repeats(keyed, marks, length), "partial-repeats")
    before = length - ANCHOR_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in slices(texts):
                kept, counts, removed = [], [], []
                for text, whole, starts in zip(texts[a:b], batch.column(2).slice(a, b - a), batch.column(3).slice(a, b - a)):
                    words = text.split()
                    change = np.zeros(len(words) + 1, np.int32)
                    if whole.is_valid:
                        at = np.asarray(whole.values)
                        np.add.at(change, np.maximum(at - before, 0), 1)
                        np.add.at(change, np.minimum(at + length, len(words)), -1)
                    if starts.is_valid:
                        at = np.asarray(starts.values)
                        np.add.at(change, at, 1)
                        np.add.at(change, at + length, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    kept.append(b" ".join(compress(words, stays.tolist())))
                    counts.append(len(words))
                    removed.append(len(words) - int(stays.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = marks.select("doc_key", "whole").join(partial, "doc_key", "full")
    return keyed.join(found, "doc_key", "left").select("doc_id", "text", "whole", "starts").mapInArrow(
        run, f"doc_id {kind}, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document of the documents table, and a digest of what stays."""
    return without_repeats(tables.documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
