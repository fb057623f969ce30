"""Quality rules for documents: fixed limits, and robust multivariate outliers.

Every text becomes a short vector of statistics. What is usual differs between languages and
sources, so each group of documents has its own centre and covariance. Those are minimum-covariance
estimates: they rest on the three quarters of a group that lie closest together, so junk does not
widen the limits that are to catch it. A document far from the centre of its group, by Mahalanobis
distance, is rejected.

The estimates are found by concentration steps over all documents at once: distances to the current
centres, the cut at three quarters of each group, and new sums over what lies within. Each step is a
grouped aggregate, so a group that holds a third of all documents is summed in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.words import WORD_BASE, Prefix, slices, split, texts_of

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics of a text, each with the least spread that an estimate gives it: smaller differences are no sign of junk.
STATISTICS = {"word_length": 0.05, "symbols": 0.04, "punctuation": 0.05, "capitals": 0.08, "digits": 0.1, "repeated": 0.15, "dup_lines": 0.2}
NAMES = list(STATISTICS)
D = len(NAMES)
#: Share of a group that its estimate rests on.
CORE = 0.75
#: Smaller groups are put together by language, and what is still small in one group.
LEAST_DOCUMENTS = 100
#: A regular document lies beyond the limit once in so many.
FALSE_ALARMS = 1_000_000
MOST_STEPS = 10
#: Distances are counted in this many slices for each doubling, to find where the core ends.
SLICES = 16
#: Estimates take half a kilobyte each and are broadcast up to this number of groups.
BROADCAST_GROUPS = 50_000
PAIRS = [(i, j) for i in range(D) for j in range(i + 1)]
_NORMAL = NormalDist()


def _chi_square(share: float, freedom: int) -> float:
    """Where the given share of a chi-square distribution lies below (Wilson and Hilferty)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + _NORMAL.inv_cdf(share) * spread**0.5) ** 3


def _share_below(x: float, freedom: int) -> float:
    spread = 2 / (9 * freedom)
    return _NORMAL.cdf(((x / freedom) ** (1 / 3) - 1 + spread) / spread**0.5)


#: The core of a normal distribution varies less than the whole; covariances are multiplied by this.
CONSISTENCY = CORE / _share_below(_chi_square(CORE, D), D + 2)
LIMIT = _chi_square(1 - 1 / FALSE_ALARMS, D)


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts for each text; see ``measured``."""
    w = split(texts)
    n, n_words = len(texts), np.diff(w.first)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    between = lambda marks, at: np.diff(np.concatenate([[0], np.cumsum(marks)])[np.minimum(at, len(marks))])
    data = w.data
    points = (data & 0xC0) != 0x80
    space = np.isin(data, [9, 10, 11, 12, 13, 32])
    kind = lambda chars: between(np.isin(data, np.frombuffer(chars, np.uint8)), begins)

    # lines that hold a word and equal an earlier one of their text
    ends = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[filled], ends[filled]
    doc = np.searchsorted(begins, starts, "right") - 1
    dup_lines = np.bincount(doc[~_firsts(doc, w.prefix.hash(starts, ends))], minlength=n)

    # words in three-word windows that stand twice or more in their text
    window = np.flatnonzero(w.doc[2:] == w.doc[:-2]) if len(w.doc) > 2 else np.empty(0, np.int64)
    hashes = Prefix(w.hashes(), WORD_BASE).hash(window, window + 3)
    again = window[_repeated(w.doc[window], hashes)]
    covered = np.zeros(len(w.doc) + 3, bool)
    for i in range(3):
        covered[again + i] = True
    return {
        "n_words": n_words, "word_chars": between(points & ~space, begins), "n_symbols": kind(SYMBOLS), "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(w.doc[covered[: len(w.doc)]], minlength=n),
        "punctuation": kind(b"!\"'(),-./:;=?@[\\]^_`{}~+"), "capitals": kind(bytes(range(65, 91))), "digits": kind(bytes(range(48, 58))),
        "lines": np.bincount(doc, minlength=n),
    }


def _order(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by text and hash, and where a value differs from the one before."""
    order = np.lexsort((hashes, doc))
    new = np.ones(len(order), bool)
    new[1:] = (doc[order][1:] != doc[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    return order, new


def _firsts(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order, new = _order(doc, hashes)
    out = np.empty(len(order), bool)
    out[order] = new
    return out


def _repeated(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order, new = _order(doc, hashes)
    out = np.empty(len(order), bool)
    out[order] = ~(new & np.append(new[1:], True))
    return out


def statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The vector of every text: shares as square roots, which evens out their spread."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    share = lambda name, of: np.sqrt(counts[name] / of)
    return np.stack([
        np.log(chars / words), share("n_symbols", chars), share("punctuation", chars), share("capitals", chars), share("digits", chars),
        share("n_repeat_words", words), share("n_dup_lines", np.maximum(counts["lines"], 1))], 1)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of every text, its statistics and whether it fails the fixed limits."""
    fields = "doc_id long, lang string, source string, " + ", ".join([*(f"{c} long" for c in COUNTS), *(f"{s} double" for s in NAMES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(3))
            for a, b in slices(texts):
                counts = text_counts(texts[a:b])
                columns = [*(counts[c].astype(np.int64) for c in COUNTS), *statistics(counts).T]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[:3], *(pa.array(c) for c in columns)], [f.split()[0] for f in fields.split(", ")])

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    ids = [F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string")]
    return docs.select(*ids, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, fields).withColumn("base_failed", failed)


def _groups(rows: DataFrame) -> DataFrame:
    """The group of every language and source: their own, what is left of the language, or the rest."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = sizes.filter(F.col("n") < LEAST_DOCUMENTS).groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("left"))
    own, of_lang = F.to_json(F.struct("lang", "source", F.lit(2).alias("level"))), F.to_json(F.struct("lang", F.lit(1).alias("level")))
    return sizes.join(small, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.when(F.col("n") >= LEAST_DOCUMENTS, own).when(F.col("left") >= LEAST_DOCUMENTS, of_lang).otherwise("rest").alias("group"))


def _small(table: DataFrame) -> DataFrame:
    """The table to join with, broadcast only if it has few enough groups."""
    return F.broadcast(table) if table.count() <= BROADCAST_GROUPS else table


def _distance() -> str:
    """Squared Mahalanobis distance: the length of the inverse factor times the difference to the centre."""
    rows = [" + ".join(f"inverse[{PAIRS.index((i, j))}] * ({NAMES[j]} - centre[{j}])" for j in range(i + 1)) for i in range(D)]
    return " + ".join(f"power({r}, 2)" for r in rows)


def _estimates(sums: DataFrame) -> DataFrame:
    """centre, inverse (of the covariance's lower triangular factor) and volume from each group's sums."""
    floor = np.diag(np.square(list(STATISTICS.values())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = np.asarray(batch.column(1), float)[:, None]
            centre, products = (np.asarray(batch.column(i).flatten(), float).reshape(len(n), -1) / n for i in (2, 3))
            covariance = np.zeros((len(n), D, D))
            for k, (i, j) in enumerate(PAIRS):
                covariance[:, i, j] = covariance[:, j, i] = products[:, k] - centre[:, i] * centre[:, j]
            factor = np.linalg.cholesky(CONSISTENCY * covariance + floor)
            inverse = np.linalg.inv(factor)[:, [i for i, _ in PAIRS], [j for _, j in PAIRS]]
            volume = 2 * np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(centre.tolist()), pa.array(inverse.tolist()), pa.array(volume)], ["group", "centre", "inverse", "volume"])

    return sums.select("group", "n", "sums", "products").mapInArrow(run, "group string, centre array<double>, inverse array<double>, volume double")


def minimum_covariance(rows: DataFrame) -> DataFrame:
    """centre and inverse for each ``group`` of rows that holds enough documents.

    Starts from medians and the spread of the middle half. Each step then takes the closest three
    quarters of every group by its current estimate and estimates anew. A group whose core gets no more
    compact is settled, and its documents take no part in further steps.
    """
    large = rows.groupBy("group").agg(
        F.count("*").alias("n"), *[F.percentile_approx(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(s) for s in NAMES]
    ).filter(F.col("n") >= LEAST_DOCUMENTS)
    variance = lambda s: F.pow((F.col(s)[2] - F.col(s)[0]) / 1.35, 2)
    moments = [F.col(NAMES[i])[1] * F.col(NAMES[j])[1] + (variance(NAMES[i]) if i == j else F.lit(0.0)) for i, j in PAIRS]
    start = large.select("group", F.lit(1.0).alias("n"), F.array(*[F.col(s)[1] for s in NAMES]).alias("sums"), F.array(*moments).alias("products"))
    now = tables.written(_estimates(start), "estimates")

    each = [f"sum({s})" for s in NAMES] + [f"sum({NAMES[i]} * {NAMES[j]})" for i, j in PAIRS]
    until = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    settled = []
    for _ in range(MOST_STEPS):
        near = rows.join(_small(now), "group").withColumn("slice", F.floor(F.log2(F.expr(_distance()) + 1e-6) * SLICES))
        slices_ = near.groupBy("group", "slice").agg(F.count("*").alias("n"), *[F.expr(e).alias(f"m{k}") for k, e in enumerate(each)])
        core = slices_.withColumn("before", F.coalesce(F.sum("n").over(until), F.lit(0))).withColumn("all", F.sum("n").over(Window.partitionBy("group"))).filter(F.col("before") < CORE * F.col("all"))
        sums = core.groupBy("group").agg(F.sum("n").alias("n"), *[F.sum(f"m{k}").alias(f"m{k}") for k in range(len(each))])
        sums = sums.select("group", "n", F.array(*[f"m{k}" for k in range(D)]).alias("sums"), F.array(*[f"m{k}" for k in range(D, len(each))]).alias("products"))
        last = now.select("group", F.col("volume").alias("before"))
        found = tables.written(_estimates(sums).join(_small(last), "group"), "estimates")
        settled.append(found.filter("volume >= before - 0.01"))
        now = found.filter("volume < before - 0.01").drop("before")
        if now.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled, now.withColumn("before", F.lit(None).cast("double"))).select("group", "centre", "inverse")


def judge(docs: DataFrame) -> DataFrame:
    """One row for each document: its counts, base_failed, distance and kept.

    Counts: n_words, word_chars (characters in words), n_symbols (characters that prose rarely
    has), n_dup_lines (lines that hold a word and repeat an earlier one) and n_repeat_words (words
    in runs of three that stand at least twice in the text). ``base_failed`` marks texts of fewer
    than 50 words and those that mostly repeat themselves. They take no part in the estimates.
    ``distance`` is the squared Mahalanobis distance to the centre of the document's group, and a
    document is kept if it passes the fixed limits and lies within LIMIT.

    Null texts count as empty; null languages and sources are values of their own. Repeated rows
    are judged alike. Where fewer than LEAST_DOCUMENTS are left for a group, only the fixed limits
    count and distance is null. An empty table gives no rows.
    """
    rows = tables.written(measured(docs), "document-statistics")
    groups = tables.written(_groups(rows.filter("NOT base_failed")), "groups")
    own = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    grouped = rows.join(_small(groups), own, "left").drop("_lang", "_source")
    estimates = minimum_covariance(tables.written(grouped.filter("NOT base_failed").select("group", *NAMES), "grouped-statistics"))
    judged = grouped.join(_small(estimates), "group", "left").withColumn("distance", F.expr(_distance()))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))).alias("kept"), "distance")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts over the whole documents table."""
    return judge(tables.documents(spark, tables_dir))
