"""Prefix trie of conversations, built from composable fingerprints of their turns.

A conversation can branch off another one: it takes the first turns of a base conversation and goes
on with later turns of its own. Such conversations are never put together as text. Each turn is
known by the SHA-256 digest of its role and text, and a sequence of turns has a fingerprint that
composes: that of the whole follows from those of its parts by one multiplication. So every prefix
of a branch is a prefix of its base, or that joined to a stretch of its own turns.

Equal fingerprints make a node of the trie. Each node is then verified: all its members must have
the same last turn, by digest, and the same parent. Should different prefixes ever share a
fingerprint, everything is fingerprinted again with other numbers.

Figures over subtrees need no walk through the trie. A node belongs to its smallest member, so the
nodes of one conversation are the end of its path, and a subtree holds exactly those nodes that the
members of its top own from there on.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.mixing import word_count

#: A fingerprint is one polynomial modulo each of these primes; products of two values fit a long.
PRIMES = (2**31 - 1, 2**31 - 19, 2**31 - 61)
LANES = range(len(PRIMES))
NODE = ["depth", *(f"f{i}" for i in LANES)]
PARENT = [f"p{i}" for i in LANES]
SUMS = [f"v{i}" for i in LANES]
ATTEMPTS = 10
#: Depths of a path that are summed in one group.
STRETCH = 1000
NO_IDS = hashlib.sha256().hexdigest()


def _points(attempt: int) -> list[int]:
    """Where the polynomials are evaluated; every attempt has its own points."""
    draw = random.Random(attempt)
    return [draw.randrange(1 << 20, p) for p in PRIMES]


def _power(base: int, exponent: str, prime: int) -> Column:
    """base ** exponent modulo prime, for exponents below 2**31: the product over its bits."""
    squares = ", ".join(f"{pow(base, 1 << bit, prime)}L" for bit in range(31))
    return F.expr(f"aggregate(array({squares}), (1L AS out, {exponent} AS rest), (s, f) -> (IF(s.rest % 2 = 1, s.out * f % {prime}L, s.out) AS out, s.rest DIV 2 AS rest), s -> s.out)")


def _fingerprinted(turns: DataFrame, points: Sequence[int]) -> DataFrame:
    """Each turn's position in its conversation, its term of the polynomials and their sums up to it.

    Turns are dealt to ranges in order, so a conversation of very many turns takes several tasks.
    Each counts from its own start; what stands in earlier ranges is composed with that afterwards.
    """
    fields = ["conv_id", "part", "position", "digest", "words", *(f"t{i}" for i in LANES), *SUMS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position, powers, sums = None, 0, [1] * len(PRIMES), [0] * len(PRIMES)
        for batch in batches:
            rows: list[tuple] = []
            for conv_id, digest in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if conv_id != last:
                    last, position, powers, sums = conv_id, 0, [1] * len(PRIMES), [0] * len(PRIMES)
                position += 1
                powers = [x * point % p for x, point, p in zip(powers, points, PRIMES)]
                terms = [int.from_bytes(digest[8 * i : 8 * i + 8], "little") % p * x % p for i, x, p in zip(LANES, powers, PRIMES)]
                sums = [(x + t) % p for x, t, p in zip(sums, terms, PRIMES)]
                rows.append((position, *terms, *sums))
            if rows:
                position_, *lanes = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), position_, batch.column(2), batch.column(3), *lanes], fields)

    order = ["conv_id", "turn", "digest"]
    ranged = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.spark_partition_id().alias("part"), "digest", "words")
    lanes = ", ".join(f"{c} long" for c in fields[5:])
    local = tables.written(ranged.mapInArrow(run, f"conv_id long, part int, position long, digest binary, words long, {lanes}"), "turn-fingerprints")

    # a conversation in several ranges is the first or last of each, so there are at most two rows for each range
    edges = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    crossing = edges.select("part", F.explode(F.array_distinct(F.array("first", "last"))).alias("conv_id")).groupBy("conv_id").agg(F.count("*").alias("n")).filter("n > 1")
    pieces = local.join(F.broadcast(crossing), "conv_id").groupBy("conv_id", "part").agg(F.max("position").alias("length"), F.max_by(F.struct(*SUMS), "position").alias("sums"))
    before, last, length, sums = [], None, 0, [0] * len(PRIMES)
    for piece in sorted(pieces.collect()):
        if piece.conv_id != last:
            last, length, sums = piece.conv_id, 0, [0] * len(PRIMES)
        powers = [pow(point, length, p) for point, p in zip(points, PRIMES)]
        before.append((piece.conv_id, piece.part, length, *powers, *sums))
        length, sums = length + piece.length, [(x + power * y) % p for x, power, y, p in zip(sums, powers, piece.sums, PRIMES)]
    names = ["_length", *(f"_power{i}" for i in LANES), *(f"_sum{i}" for i in LANES)]
    carried = local.sparkSession.createDataFrame(before, "conv_id long, part int, " + ", ".join(f"{n} long" for n in names))
    known = lambda name, default: F.coalesce(F.col(name), F.lit(default))
    return local.join(F.broadcast(carried), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("position") + known("_length", 0)).alias("position"), "digest", "words",
        *[(F.col(f"t{i}") * known(f"_power{i}", 1) % p).alias(f"t{i}") for i, p in enumerate(PRIMES)],
        *[((known(f"_sum{i}", 0) + F.col(v) * known(f"_power{i}", 1)) % p).alias(v) for i, (v, p) in enumerate(zip(SUMS, PRIMES))])


def _pieces(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The turns that each conversation refers to: its own, and those it may take from its base."""
    fields = ["position", "digest", "words", *(f"t{i}" for i in LANES), *SUMS]
    own = turns.join(branches.drop("base_id"), "conv_id", "full").select(
        "conv_id", F.coalesce("head", F.lit(0)).alias("head"), F.lit(False).alias("of_base"), *fields)
    base = turns.withColumnRenamed("conv_id", "base_id").join(branches, "base_id").filter("position <= head").select("conv_id", "head", F.lit(True).alias("of_base"), *fields)
    return tables.written(own.unionAll(base), "turn-references")


def _composed(pieces: DataFrame, points: Sequence[int]) -> DataFrame:
    """For each conversation: taken, the number of turns it has from its base, and its last node.

    The fingerprint up to an own turn is a + b * v, v being the sum of terms up to that turn. It
    takes away the skipped turns, moves the rest to its place and adds the base's first turns.
    """
    of_base, position, sums = F.col("of_base"), F.col("position"), F.struct(*SUMS)
    convs = pieces.groupBy("conv_id").agg(
        F.max("head").alias("head"), F.coalesce(F.max(F.when(of_base, position)), F.lit(0)).alias("taken"), F.coalesce(F.max(F.when(~of_base, position)), F.lit(0)).alias("length"),
        F.max(F.when(of_base, F.struct("position", *SUMS))).alias("base"), F.max(F.when(~of_base, F.struct("position", *SUMS))).alias("last"),
        F.max(F.when(~of_base & (position == F.col("head")), sums)).alias("skipped"))
    value = lambda side, i: F.coalesce(F.col(side)[SUMS[i]], F.lit(0))
    convs = convs.withColumns({f"b{i}": _power(pow(points[i], -1, p), "head - taken", p) for i, p in enumerate(PRIMES)})
    convs = convs.withColumns({f"a{i}": F.pmod(value("base", i) - value("skipped", i) * F.col(f"b{i}") % p, F.lit(p)) for i, p in enumerate(PRIMES)})
    own = F.col("length") > F.col("head")
    ends = [F.when(own, (F.col(f"a{i}") + value("last", i) * F.col(f"b{i}")) % p).otherwise(value("base", i)).alias(f"f{i}") for i, p in enumerate(PRIMES)]
    depth = F.col("taken") + F.when(own, F.col("length") - F.col("head")).otherwise(0)
    return tables.written(convs.select("conv_id", "taken", *[f"{x}{i}" for x in "ab" for i in LANES], F.struct(depth.alias("depth"), *ends).alias("end")), "composed")


def _prefixes(pieces: DataFrame, convs: DataFrame) -> DataFrame:
    """One narrow row for each prefix of each conversation, the empty one included."""
    fingerprints = []
    for i, (v, p) in enumerate(zip(SUMS, PRIMES)):
        a, b = F.when(F.col("of_base"), 0).otherwise(F.col(f"a{i}")), F.when(F.col("of_base"), 1).otherwise(F.col(f"b{i}"))
        before = F.pmod(F.col(v) - F.col(f"t{i}"), F.lit(p))
        fingerprints += [((a + b * F.col(v)) % p).alias(f"f{i}"), ((a + b * before) % p).alias(f"p{i}")]
    depth = F.col("position") + F.when(F.col("of_base"), 0).otherwise(F.col("taken") - F.col("head"))
    names = ["conv_id", *NODE, *PARENT, "digest", "words"]
    turns = pieces.filter("of_base OR position > head").join(convs.drop("end"), "conv_id").select("conv_id", depth.alias("depth"), *fingerprints, "digest", "words").select(names)
    zero, null = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = convs.select("conv_id", *[zero.alias(f) for f in NODE], *[null.alias(p) for p in PARENT], F.lit(None).cast("binary").alias("digest"), zero.alias("words"))
    return tables.written(turns.unionAll(roots), "prefixes")


def _end_digests(convs: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in order, comma-joined.

    Ranges of ids become pieces of text first, so a node at which very many end is no heavier for
    one task than its pieces, and those are hashed one after the other.
    """
    fields = ", ".join(f"{c} long" for c in NODE)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            ids: list[str] = []
            last = None
            for *node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if node != last:
                    ids = []
                    rows.append((*node, conv_id, ids))
                    last = node
                ids.append(str(conv_id))
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "first_id"], r), ids=",".join(r[-1])) for r in rows])

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == last:
                    digest.update(b",")
                elif last is not None:
                    done.append((*last, digest.hexdigest()))
                if node != last:
                    last, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], r)) for r in done])
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*last, digest.hexdigest())))])

    ends = convs.select("end.*", "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = ends.mapInArrow(join_ids, f"{fields}, first_id long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first_id").mapInArrow(hash_pieces, f"{fields}, ends_sha256 string")


def _verified_nodes(turns: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Conversations, prefixes and nodes, after checking that no node holds different prefixes."""
    for attempt in range(ATTEMPTS):
        points = _points(attempt)
        pieces = _pieces(_fingerprinted(turns, points), branches)
        convs = _composed(pieces, points)
        prefixes = _prefixes(pieces, convs)
        same = F.struct("digest", *PARENT)
        nodes = tables.written(prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.min(same).alias("low"), F.max(same).alias("high")), "nodes")
        if nodes.filter(~F.col("low").eqNullSafe(F.col("high"))).isEmpty():
            return convs, prefixes, nodes.select(*NODE, "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), *[f"low.{p}" for p in PARENT])
    raise RuntimeError(f"Different prefixes shared a fingerprint in each of {ATTEMPTS} attempts.")


def _saved_above(nodes: DataFrame) -> DataFrame:
    """The nodes with saved_above, the sum of ``saved`` over those nodes above that the same conversation owns.

    Sums run within stretches of the path; those of earlier stretches are added.
    """
    stretched = nodes.withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    long_paths = stretched.groupBy("conv_id", "stretch").agg(F.sum("saved").alias("sum")).select("conv_id", "stretch", F.sum("sum").over(earlier).alias("earlier")).filter("earlier IS NOT NULL")
    here = stretched.withColumn("here", F.coalesce(F.sum("saved").over(inside), F.lit(0)))
    return here.join(long_paths, ["conv_id", "stretch"], "left").withColumn("saved_above", F.col("here") + F.coalesce("earlier", F.lit(0))).drop("stretch", "here", "earlier")


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, a node of their trie.

    ``turns`` has conv_id, turn, role and text. ``branches`` may give conversations a base: conv_id,
    base_id and head. Such a conversation has the first ``head`` turns of its base as that stands in
    ``turns`` (fewer if it has fewer, none if it is absent), then its own turns after its first
    ``head``. Conversations without a row there stay as they are; those with only a row there have
    no turns of their own.

    Returns conv_id (the smallest of the conversations that begin so), depth (number of turns),
    parent_conv_id (null for the root, the empty beginning), n_convs, n_children, n_leaves (nodes
    without children at or below), saved_tokens (words of last turns that need not be repeated, over
    all nodes at or below) and ends_sha256 (of the ids of conversations that end here).

    Turns go by ``turn``, null first, then by a digest of role and text; repeated rows are turns of
    their own. Null roles and texts count as empty. Rows without conv_id are left out; of several
    rows for one branch the least (base_id, head) counts. Without conversations there are no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    given = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), word_count("text").alias("words"))
    if branches is None:
        branches = turns.sparkSession.createDataFrame([], "conv_id long, base_id long, head long")
    branches = branches.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.min(F.struct(F.col("base_id").cast("long").alias("base_id"), F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("long").alias("head"))).alias("b")).select("conv_id", "b.*")
    convs, prefixes, nodes = _verified_nodes(given, branches)

    up = (F.col("depth") - 1).alias("depth")
    children = nodes.filter("depth > 0").groupBy(up, *[F.col(p).alias(f) for p, f in zip(PARENT, NODE[1:])]).agg(F.count("*").alias("n_children"))
    nodes = tables.written(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "counted-nodes")
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned_saved"), F.count_if(F.col("n_children") == 0).alias("owned_leaves"))
    below = prefixes.select("conv_id", *NODE).join(owned, "conv_id").groupBy(*NODE).agg(F.sum("owned_saved").alias("all_saved"), F.sum("owned_leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(f).alias(p) for f, p in zip(NODE[1:], PARENT)], F.col("conv_id").alias("parent_conv_id"))
    return (
        _saved_above(nodes).join(below, NODE).join(_end_digests(convs), NODE, "left").join(parents, ["depth", *PARENT], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    )
