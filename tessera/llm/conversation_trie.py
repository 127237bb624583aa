"""The prefix trie of a set of conversations: what they share from their first turn on.

Each distinct sequence of first turns is a node.  The turns of a conversation
stand side by side in columns, and one ``ROLLUP`` over these columns aggregates
the prefixes of every length together.  Conversations longer than the columns
go on in further rows, grouped by the node that their earlier turns lead to.

A node is known by a 128-bit key: the exclusive or of the hashes of its turns,
each hashed with its position.  A parent's key follows from it without a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stage

# Turns in one row.
WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]
KEY = ["key1", "key2"]
PRIOR = ["prior1", "prior2"]
# A long conversation is ordered in stretches of so many turns or rows, by different tasks.
STRETCH = 1000


def _before(df: DataFrame, place: Column, order: list[Column], totals: dict[str, Column], join) -> DataFrame:
    """Add ``totals`` over the rows of the same conversation that come before, in ``order``.

    ``place`` is an integer that grows with the order.  Rows are aggregated
    within stretches of places, and the stretches among each other.
    """
    df = df.withColumn("stretch", F.floor(place / STRETCH))
    past = (Window.unboundedPreceding, -1)
    among = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(*past)
    within = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(*past)
    stretches = df.groupBy("conv_id", "stretch").agg(*(x.alias(name) for name, x in totals.items()))
    earlier = stretches.select("conv_id", "stretch", *(join(name).over(among).alias(f"earlier_{name}") for name in totals))
    return df.withColumns({name: x.over(within) for name, x in totals.items()}).join(earlier, ["conv_id", "stretch"]).drop("stretch")


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (1, 2, ...), ``role`` and ``text`` of every turn.

    Turns follow ``turn``, null first, then role and text, so repeated rows stay
    and ties have one order.  A null role or text is empty; rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    empty = F.lit("")
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    # Nulls get a stretch before all others.
    place = F.coalesce("turn", F.lit(-1 << 62))
    numbered = _before(turns, place, [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], {"n": F.count(F.lit(1))}, F.sum)
    return numbered.select("conv_id", (F.col("n") + F.coalesce("earlier_n", F.lit(0)) + 1).alias("position"), "role", "text")


def _rows_of_turns(turns: DataFrame) -> DataFrame:
    """One row for every ``WIDTH`` turns of a conversation, with the key of all turns before them."""
    hashed = turns.select(
        "conv_id", F.coalesce(F.expr(f"(position - 1) div {WIDTH}"), F.lit(0)).alias("block"), ((F.col("position") - 1) % WIDTH).alias("place"),
        *(F.when(F.col("position").isNotNull(), F.xxhash64(F.lit(seed), "position", "role", "text")).alias(k) for seed, k in enumerate(KEY)),
        F.length("text").cast("bigint").alias("size"))
    turn = F.struct(*KEY, "size")
    rows = hashed.groupBy("conv_id", "block").agg(
        *(F.bit_xor(k).alias(k) for k in KEY), *(F.max(F.when(F.col("place") == i, turn)).alias(t) for i, t in enumerate(TURNS)))
    rows = stage(rows, "turns-in-columns")
    first = rows.filter("block = 0").withColumns({p: F.lit(0).cast("bigint") for p in PRIOR})
    # Only conversations that fill a row can go on.
    later = _before(rows.filter(f"block > 0 or t{WIDTH - 1} is not null"), F.col("block"), [F.col("block")],
                    {p: F.bit_xor(k) for p, k in zip(PRIOR, KEY)}, F.bit_xor).filter("block > 0")
    zero = F.lit(0)
    later = later.withColumns({p: F.coalesce(p, zero).bitwiseXOR(F.coalesce(f"earlier_{p}", zero)) for p in PRIOR})
    return first.select(*first.columns).unionByName(later.select(*first.columns))


def _prefixes(rows: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the rows of every prefix that has a last turn, and of the root."""
    found = rows.sparkSession.sql(f"""
        select block, {', '.join(PRIOR)}, {', '.join(TURNS)}, {WIDTH} - bit_count(grouping_id()) as level, {totals}
        from {{rows}} group by block, {', '.join(PRIOR)}, rollup({', '.join(TURNS)})""", rows=rows)
    last = F.element_at(F.array(*TURNS), F.greatest("level", F.lit(1)))
    found = found.withColumn("last", F.when(F.col("level") > 0, last)).filter("last is not null or (level = 0 and block = 0)")

    def key(prior: str, k: str) -> Column:
        total = F.col(prior)
        for t in TURNS:
            total = total.bitwiseXOR(F.coalesce(F.col(t)[k], F.lit(0)))
        return total

    return found.withColumns({k: key(p, k) for p, k in zip(PRIOR, KEY)})


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's members, read in order as a stream."""
    at, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key1": at[0], "key2": at[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        done = []
        for *key, members in zip(*(batch.column(c).to_pylist() for c in (*KEY, "members"))):
            if key == at:
                digest.update(b",")
            else:
                if at:
                    done.append({"key1": at[0], "key2": at[1], "ends_sha256": digest.hexdigest()})
                at, digest = key, sha256()
            digest.update(members.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if at:
        yield row()


def _ends(rows: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node: their ids in order, joined by commas."""
    ends = rows.groupBy("conv_id").agg(*(F.coalesce(F.bit_xor(k), F.lit(0)).alias(k) for k in KEY))
    # A thousand ids at most are joined at once, however many conversations are the same.
    some = ends.groupBy(*KEY, F.shiftright("conv_id", 10).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members"))
    return (some.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "members")
            .mapInArrow(_digest_members, "key1 bigint, key2 bigint, ends_sha256 string"))


def _with_later_rows(nodes: DataFrame) -> DataFrame:
    """Add to each node at the end of a row what its conversations' further rows hold.

    Rows hang on each other in chains.  In every round a row passes its total
    to the row twice as far up, so the rounds grow with the logarithm of the
    longest conversation.
    """
    totals = ["saved_tokens", "n_leaves"]
    up = [f"up{i}" for i in (1, 2)]
    groups = nodes.filter("block > 0").groupBy(*PRIOR).agg(*(F.sum(c).alias(c) for c in totals))
    # The row that a group's prior node ends.
    above = nodes.filter(f"level = {WIDTH}").select(
        *(F.col(k).alias(p) for k, p in zip(KEY, PRIOR)), *(F.when(F.col("block") > 0, F.col(p)).alias(u) for p, u in zip(PRIOR, up)))
    groups = stage(groups.join(above, PRIOR), "later-turns")
    while not groups.filter("up1 is not null").isEmpty():
        passed = groups.filter("up1 is not null").groupBy(*(F.col(u).alias(p) for u, p in zip(up, PRIOR))).agg(
            *(F.sum(c).alias(f"more_{c}") for c in totals))
        higher = groups.select(*(F.col(p).alias(u) for p, u in zip(PRIOR, up)), *(F.col(u).alias(f"next_{u}") for u in up))
        groups = stage(groups.join(passed, PRIOR, "left").join(higher, up, "left").select(
            *PRIOR, *(F.col(f"next_{u}").alias(u) for u in up),
            *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in totals)), "later-turns")
    more = groups.select(*(F.col(p).alias(k) for p, k in zip(PRIOR, KEY)), *(F.col(c).alias(f"more_{c}") for c in totals))
    return nodes.join(more, KEY, "left").withColumns(
        {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in totals}).drop(*(f"more_{c}" for c in totals))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the prefix trie of all conversations in ``turns``.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... without gaps, as
    ``number_turns`` gives), ``role`` and ``text``; a row with a null position
    only names a conversation, which may have no turns.  Returned columns:

    - ``conv_id``: the smallest conversation that starts with the node's turns;
    - ``depth``: number of turns, 0 for the root;
    - ``parent_conv_id``: ``conv_id`` of the node one turn shorter, null for the root;
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that start with
      it, nodes one turn longer, and nodes without children from it downwards;
    - ``saved_tokens``: characters of last turns, from it downwards, that need
      not be stored again because conversations share them;
    - ``ends_sha256``: SHA-256 of the ids of conversations that end there,
      ascending and joined by commas.

    No conversations give no nodes.
    """
    rows = stage(_rows_of_turns(turns), "turns-by-prior-node")
    nodes = stage(_prefixes(rows, "min(conv_id) as conv_id, count(*) as n_convs"), "prefixes")
    parent = [F.col(k).bitwiseXOR(F.col("last")[k]) for k in KEY]
    children = nodes.filter("last is not null").groupBy(*(p.alias(k) for p, k in zip(parent, KEY))).agg(F.count(F.lit(1)).alias("n_children"))
    weighed = nodes.join(children, KEY, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("bigint"),
        "saved_tokens": (F.col("n_convs") - 1) * F.coalesce(F.col("last.size"), F.lit(0))})
    if not nodes.filter("block > 0").isEmpty():
        weighed = _with_later_rows(stage(weighed, "weighed-prefixes"))
    # A node is the shortest prefix of its subtree, with the most conversations and the smallest id.
    whole = stage(_prefixes(weighed.drop("last"), """min(conv_id) as conv_id, max(n_convs) as n_convs, min_by(n_children, level) as n_children,
        sum(n_leaves) as n_leaves, sum(saved_tokens) as saved_tokens"""), "subtrees")
    above = whole.select(*(F.col(k).alias(f"up_{k}") for k in KEY), F.col("conv_id").alias("parent_conv_id"))
    return (whole.withColumns({f"up_{k}": F.when(F.col("last").isNotNull(), p) for k, p in zip(KEY, parent)})
            .join(above, [f"up_{k}" for k in KEY], "left").join(_ends(rows), KEY, "left")
            .select("conv_id", (F.col("block") * WIDTH + F.col("level")).alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
