"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A split pattern cuts texts into words. In each task, the words not met before become rows of
token positions in an in-memory DuckDB database. A recursive query joins neighbouring positions with
the merge table and contracts, in every word at once, the leftmost pair of lowest rank until no
pair can be merged. Decoding joins token ids with the vocabulary and puts their bytes together by
an ordered aggregate.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.words import slices, texts_of

RANKS = "byte_bpe_multi_50k.tiktoken"
# Unicode white space, written out because libraries differ in what \s holds.
_W = r"\t-\r \x85\xa0  -     　"
# The vocabulary's split pattern: contractions, letters, numbers, other signs, white space.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_W}\p{{L}}\p{{N}}]+|[{_W}]+(?![^{_W}])|[{_W}]+")
# White space with the run of other characters after it: no match of SPLIT spans two of these.
_PARTS = regex.compile(rf"[{_W}]*[^{_W}]+|[{_W}]+")
_DOUBLE_SPACE = regex.compile(rf"[{_W}][{_W}]")
# Where a long text can be cut: after a part and before the white space that begins the next.
_CUT = regex.compile(rf"[^{_W}](?=[{_W}])")
#: What a worker remembers of encoded parts, in bytes with an allowance for each entry; it starts afresh beyond that.
KNOWN_BYTES = 100_000_000
ENTRY_BYTES = 160
#: Bytes of new words, and tokens to decode, that one query takes.
WORD_BYTES = 200_000
TOKENS_AT_ONCE = 100_000
#: Longer words are merged one by one with a heap: the recursive query keeps each of its rounds.
LONG_WORD_BYTES = 200
SLICE_BYTES = 500_000

CONTRACT_SQL = """
WITH RECURSIVE contracted(word, ids, round) AS (
    SELECT word, ids, 0 FROM letters
  UNION ALL
    SELECT c.word, c.ids[:b.at - 1] || [b.merged] || c.ids[b.at + 2:], c.round + 1
    FROM contracted c JOIN (
        SELECT p.word, min(m.merged) AS merged, arg_min(p.pos, m.merged * 1000 + p.pos) AS at
        FROM (
            SELECT word, generate_subscripts(ids[2:], 1) AS pos, unnest(ids[:-2]) AS id, unnest(ids[2:]) AS following
            FROM contracted
        ) p JOIN merges m ON m.lhs = p.id AND m.rhs = p.following
        GROUP BY p.word
    ) b ON b.word = c.word
)
SELECT word, unnest(arg_max(ids, round)) AS id FROM contracted GROUP BY word
"""

DECODE_SQL = """
SELECT doc, string_agg(v.chars, '' ORDER BY pos) AS chars
FROM (SELECT doc, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM encoded) t
JOIN vocabulary v ON v.id = t.id
GROUP BY doc
"""

_codecs: dict[str, "Codec"] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes texts with the vocabulary of one rank file."""

    def __init__(self, path: str):
        import duckdb

        self.ranks = read_ranks(path)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        halves = [(self.ranks.get(t[:i]), self.ranks.get(t[i:]), r) for t, r in self.ranks.items() for i in range(1, len(t))]
        lhs, rhs, merged = zip(*[h for h in halves if None not in h])
        self._table("merges", lhs=pa.array(lhs, pa.int32()), rhs=pa.array(rhs, pa.int32()), merged=pa.array(merged, pa.int32()))
        self._table("vocabulary", id=pa.array(self.ranks.values(), pa.int32()), chars=pa.array([t.decode("latin-1") for t in self.ranks]))
        self.letter = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}  # of words and of parts, most of which are one word
        self.known_bytes = 0

    def _table(self, name: str, **columns: pa.Array) -> None:
        rows = pa.table(columns)
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as packed 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD_BYTES]
        for i in set(range(len(words))).difference(short):
            out[i] = self._merge_long(words[i])
        if not short:
            return out
        offsets = np.cumsum([0, *(len(words[i]) for i in short)], dtype=np.int32)
        letters = pa.array(self.letter[np.frombuffer(b"".join(words[i] for i in short), np.uint8)])
        self._table("letters", word=pa.array(range(len(short)), pa.int32()), ids=pa.ListArray.from_arrays(pa.array(offsets), letters))
        found = self.db.execute(CONTRACT_SQL).fetchnumpy()
        order = np.argsort(found["word"], kind="stable")
        ids = np.asarray(found["id"], np.int32)[order].tobytes()
        ends = (4 * np.cumsum(np.bincount(found["word"], minlength=len(short)))).tolist()
        for i, a, b in zip(short, [0, *ends], ends):
            out[i] = ids[a:b]
        return out

    def _merge_long(self, word: bytes) -> bytes:
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        following, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        pairs: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            j = following[i] if i >= 0 else len(word)
            if j < len(word) and (rank := self.ranks.get(parts[i] + parts[j])) is not None:
                heapq.heappush(pairs, (rank, i, parts[i] + parts[j]))

        for i in range(len(word)):
            offer(i)
        while pairs:
            _, i, both = heapq.heappop(pairs)
            j = following[i]
            if parts[i] is None or j >= len(word) or parts[i] + parts[j] != both:
                continue  # one of the two has been merged since
            parts[i], parts[j], following[i] = both, None, following[j]
            if following[j] < len(word):
                before[following[j]] = i
            offer(i)
            offer(before[i])
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text; long texts are encoded piece by piece."""
        if sum(map(len, texts)) <= SLICE_BYTES:
            return self._encode(texts)
        return [b"".join(ids for piece in pieces(t) for ids in self._encode([piece])) for t in texts]

    def _encode(self, texts: list[str]) -> list[bytes]:
        parts = [
            _PARTS.findall(t) if "\0" in t or _DOUBLE_SPACE.search(t) else t.replace(" ", "\0 ").split("\0") for t in texts
        ]
        if self.known_bytes > KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        flat = list(chain.from_iterable(parts))
        found = list(map(self.known.get, flat))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        new = {flat[i]: SPLIT.findall(flat[i]) for i in unknown}
        words = list({w for ws in new.values() for w in ws if w not in self.known})
        merged = [w.encode() for w in words]
        for a, b in slices(merged, WORD_BYTES):
            self.known.update(zip(words[a:b], self._merge_words(merged[a:b])))
        composed = {p: b"".join(map(self.known.__getitem__, ws)) for p, ws in new.items() if len(ws) != 1}
        self.known.update(composed)
        self.known_bytes += 6 * sum(map(len, chain(composed, words))) + ENTRY_BYTES * (len(composed) + len(words))
        for i in unknown:
            found[i] = self.known[flat[i]]
        ends = list(accumulate(map(len, parts)))
        return [b"".join(found[a:b]) for a, b in zip([0, *ends], ends)]

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes that lists of token ids stand for, found in runs of a bounded number of tokens."""
        ends = np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ids), 0))
        flat = pa.compute.list_flatten(ids)
        out: list[list[bytes]] = [[] for _ in ends]
        for begin in range(0, len(flat), TOKENS_AT_ONCE):
            end = min(begin + TOKENS_AT_ONCE, len(flat))
            first, last = np.searchsorted(ends, [begin, end - 1], "right")
            cuts = np.clip(np.concatenate([[begin], ends[first : last + 1]]), begin, end) - begin
            run = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), flat.slice(begin, end - begin))
            self._table("encoded", doc=pa.array(range(first, last + 1), pa.int32()), ids=run)
            for doc, chars in self.db.execute(DECODE_SQL).fetchall():
                out[doc].append(chars.encode("latin-1"))
        return [b"".join(runs) for runs in out]


def pieces(text: str) -> Iterator[str]:
    """The text in pieces that can be encoded apart, of about SLICE_BYTES characters where it has white space."""
    begin = 0
    while cut := _CUT.search(text, begin + SLICE_BYTES):
        yield text[begin : cut.end()]
        begin = cut.end()
    yield text[begin:]


def codec(path: str) -> Codec:
    """The codec of this Python process for a rank file; it is loaded once."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def _packed(encoded: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def _run(docs: DataFrame, column: str, ranks_file: str, encode: bool, decode: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = texts_of(batch.column(1)) if encode else [b"\0" * 4 * len(x) if x.is_valid else b"" for x in batch.column(1)]
            for a, b in slices(rows, SLICE_BYTES):
                ids = _packed(codec(ranks_file).encode([t.decode() for t in rows[a:b]])) if encode else batch.column(1).slice(a, b - a)
                columns = {"doc_id": batch.column(0).slice(a, b - a)}
                if encode:
                    columns["ids"] = ids
                if decode:
                    columns["decoded"] = pa.array(codec(ranks_file).decode(ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", column).mapInArrow(run, f"doc_id {kind}" + ", ids array<int>" * encode + ", decoded binary" * decode)


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return doc_id and ids, the token ids of every whole text.

    ``ranks_file`` is a path that every executor has. Null and empty texts have no ids. Names of
    special tokens are plain text. Repeated rows are encoded alike; an empty table gives no rows.
    """
    return _run(docs, "text", ranks_file, True, False)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Return doc_id and decoded, the bytes that ``ids`` stand for; null and empty lists have none."""
    return _run(encoded, "ids", ranks_file, False, True)


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return doc_id, ids and the bytes decoded from them, in one pass over the texts."""
    return _run(docs, "text", ranks_file, True, True)


def ranks_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)


def round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for the documents table."""
    return digests(encode_and_decode(tables.documents(spark, tables_dir), ranks_path(tokenizer_dir)))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
