"""Prefix trie of conversations that are put together from parts of others.

A conversation is rebuilt as the first turns of a base conversation followed by
the rest of its own.  Its text is never put together.  The fingerprint of a
sequence of turns is the sum of ``turn hash * B**position`` modulo a prime, so
the fingerprint of a head and that of a suffix combine by one multiplication and
one addition: every conversation becomes an affine map over the running sums of
its own turns.  Equal fingerprints are proven equal: nodes with the same
fingerprint must agree on parent and last turn, and turns with the same hash
must agree on role and text.  Otherwise everything is hashed anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.tables import written

#: Fingerprints are taken modulo both primes, whose products fit a 64-bit integer.
PRIMES = ((1 << 31) - 1, (1 << 31) - 19)
#: Rows of one conversation that one task puts in order, and ids joined to one text.
BLOCK = 1000
NODE = ["depth", "node"]


def _power(base: int, exponent: str, prime: int) -> str:
    """SQL for ``base ** exponent`` modulo ``prime``, for exponents from 0 to 2**31 - 1."""
    factors = [f"if(({exponent} & {1 << bit}L) = 0, 1L, {pow(base, 1 << bit, prime)}L)" for bit in range(31)]
    return reduce(lambda x, y: f"({x} * {y} % {prime}L)", factors)


def _sums_before(rows: DataFrame, block: Column, order: list, **values: Column) -> DataFrame:
    """Add to every row the sums of ``values`` over the earlier rows of its ``conv_id``.

    Blocks of a conversation are summed apart and their totals carried on, so
    no task holds a whole conversation.
    """
    rows = rows.withColumn("block", block)
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "block").agg(*[F.sum(v).alias(f"_{n}") for n, v in values.items()])
    totals = totals.select("conv_id", "block", *[F.coalesce(F.sum(f"_{n}").over(across), F.lit(0)).alias(f"_{n}") for n in values])
    rows = rows.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(n) for n, v in values.items()])
    rows = rows.join(totals, ["conv_id", "block"]).withColumns({n: F.col(n) + F.col(f"_{n}") for n in values})
    return rows.drop("block", *[f"_{n}" for n in values])


def _hashed_turns(turns: DataFrame, bases: tuple[int, int], seed: int) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``turn_hash``, ``bytes`` and the running fingerprints ``sum0`` and ``sum1``."""
    slim = written(turns.select("conv_id", "turn", "role", F.xxhash64(F.lit(seed), "role", "text").alias("turn_hash"), F.octet_length("text").cast("long").alias("bytes")))
    # Turns without a number stand first, in a block of their own.
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    order = [F.asc_nulls_first("turn"), "role", "turn_hash"]
    placed = _sums_before(slim, block, order, place=F.lit(1))
    for k, prime in enumerate(PRIMES):
        placed = placed.withColumn(f"part{k}", F.expr(f"pmod(turn_hash, {prime}L) * {_power(bases[k], 'place', prime)} % {prime}L"))
    sums = _sums_before(placed, F.floor(F.col("place") / BLOCK), ["place"], sum0=F.col("part0"), sum1=F.col("part1"))
    return sums.select("conv_id", "place", "turn_hash", "bytes", *[((F.col(f"sum{k}") + F.col(f"part{k}")) % prime).alias(f"sum{k}") for k, prime in enumerate(PRIMES)])


def _members(turns: DataFrame, base: Column, head: Column, bases: tuple[int, int]) -> DataFrame:
    """One row per rebuilt conversation and depth: its node, the parent node, the last turn, and whether it ends there."""
    sums = ["sum0", "sum1"]
    convs = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    plan = convs.select("conv_id", "n_turns", base.cast("long").alias("base"), head.cast("long").alias("head"))
    plan = plan.join(convs.select(F.col("conv_id").alias("base"), F.col("n_turns").alias("n_base")), "base", "left")
    plan = plan.withColumn("taken", F.least("head", F.coalesce("n_base", F.lit(0))))
    plan = plan.withColumn("length", F.col("taken") + F.greatest(F.col("n_turns") - F.col("head"), F.lit(0)))
    # Fingerprints of the base's head and of the own turns that the head replaces.
    for name, key, place in (("base", "base", F.col("taken") - 1), ("own", "conv_id", F.col("head") - 1)):
        ends = turns.select(F.col("conv_id").alias(key), F.col("place").alias("end"), *[F.col(s).alias(f"{name}_{s}") for s in sums])
        plan = plan.withColumn("end", place).join(ends, [key, "end"], "left").drop("end").fillna(0, [f"{name}_{s}" for s in sums])
    plan = written(plan)

    heads = plan.filter("taken > 0").select("base", F.col("conv_id").alias("member"), "taken", "length")
    heads = turns.withColumnRenamed("conv_id", "base").join(heads, "base").filter("place < taken")
    heads = heads.select(F.col("member").alias("conv_id"), (F.col("place") + 1).alias("depth"), "length", "turn_hash", "bytes", *sums)
    shifted = [
        F.expr(f"pmod(base_sum{k} + {_power(pow(bases[k], -1, prime), '(head - taken)', prime)} * pmod(sum{k} - own_sum{k}, {prime}L), {prime}L)").alias(f"sum{k}")
        for k, prime in enumerate(PRIMES)
    ]
    tails = turns.join(plan.filter("n_turns > head").drop("n_turns"), "conv_id").filter("place >= head")
    tails = tails.select("conv_id", (F.col("taken") + F.col("place") - F.col("head") + 1).alias("depth"), "length", "turn_hash", "bytes", *shifted)

    parents = [
        F.expr(f"pmod(sum{k} - pmod(turn_hash, {prime}L) * {_power(bases[k], '(depth - 1)', prime)} % {prime}L, {prime}L)") for k, prime in enumerate(PRIMES)
    ]
    rows = heads.unionByName(tails).select(
        "conv_id", "depth", (F.shiftleft("sum0", 31) + F.col("sum1")).alias("node"), (F.shiftleft(parents[0], 31) + parents[1]).alias("parent"),
        "turn_hash", "bytes", (F.col("depth") == F.col("length")).alias("last"),
    )
    none = F.lit(0).cast("long")
    roots = plan.select("conv_id", none.alias("depth"), none.alias("node"), F.lit(None).cast("long").alias("parent"), none.alias("turn_hash"), none.alias("bytes"), (F.col("length") == 0).alias("last"))
    return rows.unionByName(roots)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of each node's rows.

    Blocks of ids are joined in parallel; a node's digest then reads its blocks one after the other.
    """
    ids = ends.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for depth, node, text in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if (depth, node) == current:
                    digest.update(b"," + text.encode())
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (depth, node), hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), row)) for row in done], schema)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*current, digest.hexdigest())))], schema)

    schema = pa.schema([("depth", pa.int64()), ("node", pa.int64()), ("ends_sha256", pa.string())])
    return ids.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(run, "depth long, node long, ends_sha256 string")


def _differs(*columns: str) -> list[Column]:
    return [(F.min(c) != F.max(c)).alias(f"differs_{k}") for k, c in enumerate(columns)]


def conversation_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """Trie of all rebuilt conversations: the first ``head`` turns of conversation ``base``, then the own turns after the first ``head``.

    ``base`` and ``head`` are expressions over ``conv_id``.  Turns are ordered by
    ``turn``, those without a number first, and on ties by ``role`` and a hash of
    the text; repeated rows are turns of their own.  Null ``role`` and ``text``
    are empty; rows without a ``conv_id`` belong to no conversation and are left
    out.  A base that does not exist gives no turns.  An empty table has no trie.

    One row per node: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of last turns that sharing saves in the subtree) and
    ``ends_sha256`` (digest of the ids of members that end at the node).
    """
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    for seed in count(1):
        bases = tuple(int.from_bytes(hashlib.sha256(f"{seed} {p}".encode()).digest()[:8]) % (p - 2) + 2 for p in PRIMES)
        texts = turns.groupBy(F.xxhash64(F.lit(seed), "role", "text").alias("turn_hash")).agg(*_differs("role", "text"))
        members = written(_members(written(_hashed_turns(turns, bases, seed)), base, head, bases))
        nodes = written(
            members.groupBy(*NODE).agg(
                F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"), F.max("bytes").alias("bytes"), *_differs("parent", "turn_hash")
            )
        )
        if nodes.filter("differs_0 or differs_1").isEmpty() and texts.filter("differs_0 or differs_1").isEmpty():
            break
    return _subtree_sums(nodes, members)


def _subtree_sums(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Add to each node what its whole subtree holds, without walking the levels.

    A node belongs to its smallest member.  The nodes that a conversation owns
    are the end of its path, so a subtree holds all nodes owned by its members
    but those that its own smallest member owns above it.
    """
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    owned = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    owned = written(owned.select("conv_id", *NODE, "parent", "n_convs", "n_children", "saved"))
    owners = owned.groupBy("conv_id").agg(F.sum("saved").alias("all_saved"), F.count(F.when(F.col("n_children") == 0, 1)).alias("leaves"))
    held = members.select("conv_id", *NODE).join(owners, "conv_id").groupBy(*NODE).agg(F.sum("all_saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    above = _sums_before(owned, F.floor(F.col("depth") / BLOCK), ["depth"], saved_above=F.col("saved"))
    parents = owned.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = above.join(held, NODE).join(_id_digests(members.filter("last")), NODE, "left").join(parents, ["depth", "parent"], "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
