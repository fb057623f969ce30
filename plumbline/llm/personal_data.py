"""Personal data in documents: fixed patterns, and contexts learned from what they find.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. They are the
seeds of a bootstrap: the words before a seed are a lexical pattern, and any other token with a
digit or an at sign that follows the same words is a candidate identifier. Patterns and the values
they precede form a graph. A pattern is as credible as the values it is seen with, a value as the
credible patterns that precede it. In every round, values discovered in the round before count as
evidence, so patterns that never stood before a seed become credible too. Values behind credible
patterns are reported as further spans of kind ``id``.

Everything runs as DataFrame expressions; each text is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm import tables

# Possessive forms of the four patterns: they match the same text without backtracking. Where a
# match may only begin at a run's start, what follows the last match (\G) counts as one too.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: Candidate identifiers: tokens of at least five characters with a digit or an at sign.
_OUTSIDE = r"\s=:\"'()<>\[\],;"
CANDIDATE = rf"(?<![^{_OUTSIDE}])(?=[^{_OUTSIDE}0-9@]*+[0-9@])[^{_OUTSIDE}]{{5,}}+"
#: How many rounds of scoring, the score from which a pattern is credible, and how many different
#: values, trusted ones among them, it must precede.
ROUNDS = 3
CREDIBLE = 0.6
LEAST_VALUES = 3
LEAST_TRUSTED = 2
#: A discovered value is evidence for further patterns only if this share of the patterns before it
#: is credible; years and other everyday numbers stand behind far too many others.
OWN_PATTERNS = 0.5
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _found(text: Column, pattern: str) -> Column:
    """Matches as an array of (start, end, value, before), positions in code points.

    ``before`` holds up to 60 characters that precede the match, back to the match before it.
    Appending to an array copies it, so positions are summed up within blocks of about the square
    root of the number of matches, then over the blocks.
    """

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def placed(pairs: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        size = F.sqrt(F.size(pairs)).cast("int") + 1
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / size).cast("int")), lambda i: F.aggregate(F.slice(pairs, i * size + 1, size), none, add))
        return _let(blocks, joined)

    def joined(blocks: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(blocks, first, lambda s, b: F.struct((s["at"] + b["at"]).alias("at"), F.array_append(s["starts"], s["at"]).alias("starts")), lambda s: s["starts"])
        moved = lambda block, by: F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.flatten(F.zip_with(blocks, starts, moved))

    def paired(values: Column) -> Column:
        pair = lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(60)).alias("before"), value.alias("value"))
        return F.when(F.size(values) == 0, F.array().cast(_SPANS)).otherwise(
            _let(F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values, pair), placed))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), paired)


def _luhn(digits: Column) -> Column:
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind that pass their checks; a match that fails is dropped, not tried again."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    none = F.array().cast(_SPANS)
    has_digit = text.rlike("[0-9]")
    ip = lambda s: F.forall(F.split(s["value"], "[.]"), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(s["value"], "[.]"), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    return {
        "email": F.when(F.contains(text, F.lit("@")), _found(text, EMAIL)).otherwise(none),
        "ip": F.when(has_digit, F.filter(_found(text, IP), ip)).otherwise(none),
        "card": F.when(has_digit, F.filter(_found(text, CARD), lambda s: F.length(digits(s)).between(13, 19) & _luhn(digits(s)))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(_found(text, PHONE), lambda s: F.length(digits(s)).between(9, 15))).otherwise(none),
    }


def _pattern(before: Column) -> Column:
    """The last two words before a value, with the signs that join them; null without a letter."""
    words = F.split(F.trim(F.regexp_replace(F.lower(before), r"\s+", " ")), " ")
    pattern = F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2), " ")
    return F.when(pattern.rlike(r"\p{L}"), pattern)


def credible_patterns(mentions: DataFrame) -> DataFrame:
    """Score the graph of patterns and values; return the patterns that can be relied on.

    ``mentions`` has pattern, value and seed (whether the value is known personal data). A pattern's
    own finds are no evidence for it before it is credible, so no pattern lifts itself.
    """
    edges = tables.written(mentions.groupBy("pattern", "value").agg(F.max("seed").cast("int").cast("double").alias("seed")), "pattern-edges")
    values = edges.select("pattern", "value", F.col("seed").alias("trust"))
    for i in range(ROUNDS):
        patterns = values.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("score"), F.count_if(F.col("trust") > 0).alias("trusted"), F.count("*").alias("n_values"))
        enough = (F.col("score") >= CREDIBLE) & (F.col("trusted") >= LEAST_TRUSTED) & (F.col("n_values") >= LEAST_VALUES)
        credible = tables.written(patterns.filter(enough).select("pattern", "score"), "credible-patterns")
        if i < ROUNDS - 1:
            # a value is wrong only if every credible pattern that precedes it is
            wrong = F.exp(F.sum(F.log(1 - F.least(F.coalesce("score", F.lit(0.0)), F.lit(0.999)))))
            own = F.count("score") >= OWN_PATTERNS * F.count("*")
            found = edges.join(credible, "pattern", "left").groupBy("value").agg(F.when(own, 1 - wrong).otherwise(0.0).alias("found")).filter("found > 0")
            values = edges.join(found, "value", "left").select("pattern", "value", F.greatest("seed", "found").alias("trust"))
    return credible


def _mentions(found: DataFrame) -> DataFrame:
    """Seeds, and the candidates that overlap none, with the pattern before each."""
    kind = lambda array, seed: found.select("row", F.explode(array).alias("m")).select(
        "row", "m.start", "m.end", F.lower("m.value").alias("value"), _pattern(F.col("m.before")).alias("pattern"), F.lit(seed).alias("seed"))
    # seeds that begin before a candidate ends come before it; one of them overlaps if it ends after its start
    ordered = Window.partitionBy("row").orderBy(F.when(F.col("seed"), F.col("start")).otherwise(F.col("end")), "seed").rowsBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.max(F.when(F.col("seed"), F.col("end"))).over(ordered), F.lit(0))
    return kind(F.concat(*KINDS), True).unionAll(kind("candidates", False)).withColumn("covered", covered).filter(
        "pattern IS NOT NULL AND (seed OR covered <= start)").drop("covered")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id, one array of (start, end) for each kind of KINDS, and ``id``, the learned spans.

    Positions count code points, ends exclusive. Null and empty texts have no spans. Rows that
    repeat an id each get their own row. An empty table gives no rows.
    """
    text = F.col("text")
    first = tables.texts(docs).select("doc_id", F.expr("uuid()").alias("row"), "text")
    spans = base_spans(text)
    candidates = F.when(text.rlike("[0-9@]"), _found(text, CANDIDATE)).otherwise(F.array().cast(_SPANS))
    found = tables.written(first.select("doc_id", "row", *[c.alias(k) for k, c in spans.items()], candidates.alias("candidates")), "personal-data")
    mentions = tables.written(_mentions(found), "mentions")
    learned = mentions.filter("NOT seed").join(credible_patterns(mentions), "pattern").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("id"))
    plain = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS]
    return found.select("doc_id", "row", *plain).join(learned, "row", "left").drop("row").withColumn(
        "id", F.coalesce("id", F.array().cast("array<struct<start:int,end:int>>")))


def _listed(kinds: tuple[str, ...]) -> Column:
    """All spans of the kinds as kind:start:end, joined by commas."""

    def texts(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(texts, kinds)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document of the documents table."""
    found = find_personal_data(tables.documents(spark, tables_dir))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed(KINDS), 256).alias("base_sha256"), _listed((*KINDS, "id")).alias("spans"), F.size("id").cast("long").alias("n_id"))
