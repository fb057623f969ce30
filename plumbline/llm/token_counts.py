"""Token counts of documents under a SentencePiece model.

Spark hands over Arrow batches; each is worked through in slices of bounded bytes, so a few very
long texts weigh no more than many short ones. Texts are cut before each run of spaces that
follows another character. No piece of the vocabulary has a space after another character, so no
merge crosses such a cut and the counts of the parts add up. Parts seen before are not encoded
again, and only lengths leave the function.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.words import slices, texts_of

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
#: Lengths of parts that a worker remembers; it starts afresh beyond that.
KNOWN_PARTS = 1_000_000
SPACE_MARK = "▁"
_PARTS = re.compile(" +[^ ]*")
_counters: dict[str, "Counter"] = {}


class Counter:
    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces):
            raise ValueError(f"{model_file} has pieces that span several words; texts can't be cut before spaces")
        self.known: dict[str, int] = {}  # "" is a single space that no word follows

    def parts(self, text: str) -> list[str]:
        """Parts of a text, each without the one space that the model puts before it again."""
        if SPACE_MARK in text:  # the model's own sign for a space
            text = text.replace(SPACE_MARK, " ")
        words = text.split(" ") if text else []
        return [p[1:] for p in _PARTS.findall(" " + text)] if "" in words else words

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.parts(t) for t in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        self.known[""] = 1
        return [sum(map(self.known.__getitem__, p)) for p in parts]


def counter(model_file: str) -> Counter:
    """The counter of this Python process for a model; it is loaded once."""
    if model_file not in _counters:
        _counters[model_file] = Counter(model_file)
    return _counters[model_file]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens of every whole text.

    ``model_file`` is a path that every executor has. Null and empty texts have no bytes and no
    tokens. Begin and end tokens are not counted, and their names inside a text are plain text.
    Repeated rows and null ids are returned as they are; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, tokens = texts_of(batch.column(1)), []
            for a, b in slices(texts):
                tokens += counter(model_file).count([t.decode() for t in texts[a:b]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the documents table, and which documents exceed the context of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(tables.documents(spark, tables_dir), os.path.join(folder, MODEL))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
