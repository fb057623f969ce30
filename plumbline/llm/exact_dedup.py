"""Exact duplicates of documents, found with compressed radix tries.

Texts are dealt to partitions by their length and a hash of their content. Each partition owns
the texts it gets: it inserts their bytes into a radix trie whose terminal nodes hold the id that
stays and the number of copies, so two texts count as equal only when every byte is. A first trie
in each input partition merges local copies, which keeps a text with very many copies from
filling one task. Tries hold a bounded number of bytes: the first one hands its largest subtree
on to the shuffle, and the second one is emptied whenever no later text can equal those it holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import tables

#: Bytes of edge labels that one trie may hold.
TRIE_BYTES = 48_000_000
OUT_BYTES = 4_000_000


class Trie:
    """A radix trie over byte strings; a node is [edges by first byte, keep id, copies]."""

    def __init__(self, largest: bool):
        self.better = (lambda a, b: b is None or (a is not None and a > b)) if largest else (
            lambda a, b: b is None or (a is not None and a < b))
        self.clear()

    def clear(self) -> None:
        self.root: list = [{}, None, 0]
        self.held: dict[int, int] = {}  # bytes below each edge of the root
        self.size = 0

    def add(self, text: bytes, keep: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                child: list = [{}, None, 0]
                node[0][text[at]] = (text[at:], child)
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at
                self.size += len(text) - at
                node = child
                break
            label, child = edge
            if not text.startswith(label, at):
                same = _shared(label, text, at)
                middle: list = [{label[same]: (label[same:], child)}, None, 0]
                node[0][text[at]] = (label[:same], middle)
                child, label = middle, label[:same]
            node, at = child, at + len(label)
        if node[2] == 0 or self.better(keep, node[1]):
            node[1] = keep
        node[2] += copies

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Every text below one edge of the root, or in the whole trie, with its terminal."""
        if first is None:
            todo = [(b"", self.root)]
            self.clear()
        else:
            todo = [self.root[0].pop(first)]
            self.size -= self.held.pop(first)
        while todo:
            text, node = todo.pop()
            if node[2]:
                yield text, node[1], node[2]
            todo += [(text + label, child) for label, child in node[0].values()]

    def largest_subtree(self) -> int:
        return max(self.held, key=self.held.get)


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _batches(rows: Iterator[tuple], schema: pa.Schema, weigh) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weigh(row)
        if size > OUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _content_hash(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def distinct_texts(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """One row for each distinct text: text_sha256, keep_id, group_size."""
    local = pa.schema([("n_bytes", pa.int64()), ("content", pa.int64()), ("text", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64())])
    owned = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])

    def merge_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            trie = Trie(keep_largest)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    trie.add(text.as_buffer().to_pybytes(), doc_id, 1)
                    while trie.size > TRIE_BYTES:
                        yield from trie.take(trie.largest_subtree())
            yield from trie.take()

        yield from _batches(((len(t), _content_hash(t), t, keep, n) for t, keep, n in rows()), local, lambda r: r[0] + 40)

    def merge_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            trie, last = Trie(keep_largest), None
            for batch in batches:
                n_bytes, content, text, keep, copies = (batch.column(i) for i in range(5))
                for i, key in enumerate(zip(n_bytes.to_pylist(), content.to_pylist())):
                    if key != last and trie.size > TRIE_BYTES:
                        yield from trie.take()
                    trie.add(text[i].as_py(), keep[i].as_py(), copies[i].as_py())
                    last = key
            yield from trie.take()

        yield from _batches(((hashlib.sha256(t).hexdigest(), keep, n) for t, keep, n in rows()), owned, lambda r: 100)

    return (
        tables.texts(docs)
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(merge_local, "n_bytes long, content long, text binary, keep_id long, copies long")
        .repartition("n_bytes", "content")
        .sortWithinPartitions("n_bytes", "content")
        .mapInArrow(merge_owned, "text_sha256 string, keep_id long, group_size long")
    )


def mark_copies(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """Tell for every document which one of its group of equal texts stays.

    Returns doc_id, keep_id (the largest doc_id of the group, or the smallest), group_size, kept
    and text_sha256. Texts are compared byte by byte without any change. A null text equals an
    empty one. A null doc_id stays only where no copy has an id. Rows that repeat an id together
    with its text are one document: all of them are kept or none. An empty table gives no rows.
    """
    hashed = tables.texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return hashed.join(distinct_texts(docs, keep_largest), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """Exactly one row for every distinct text, columns unchanged; a text's largest doc_id stays.

    Of rows that repeat an id together with its text, any one stays.
    """

    def row_key(sha256: Column, doc_id: str) -> Column:
        return F.concat(sha256, F.lit(" "), F.coalesce(F.col(doc_id).cast("long").cast("string"), F.lit(""))).alias("_row_key")

    stays = distinct_texts(docs, keep_largest).select(row_key(F.col("text_sha256"), "keep_id"))
    keyed = docs.select("*", row_key(F.sha2(F.coalesce("text", F.lit("")), 256), "doc_id"))
    return keyed.join(stays, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-copy groups over the whole documents table."""
    return mark_copies(tables.documents(spark, tables_dir))
