"""A trie of conversations that share their first turns, measured along an Euler tour.

A model that has read the beginning of a conversation needn't read it again for the next
one that begins alike. The trie has a node for each distinct beginning, and tells how many
conversations share it and how much text that saves in it and below.

An Euler tour enters and leaves each node once, so a subtree is a stretch of the tour, and
its sums are differences of running totals. The tour is a list in which every arc only
knows the next one. Ranking that list, by letting everyone skip to where its next one
points in turn, gives each arc its position after a number of rounds that grows with the
list's logarithm. Arcs that follow each other within one conversation are one link of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.texts import stored

#: Running totals are made in blocks of two to this power.
BLOCK_BITS = 16
#: Rows written by one task differ only in so many low bits of their place.
TASK_BITS = 33
#: Nodes with more than one in so many of all nodes as children are joined with these apart.
HOT = 1000
#: Ids that end at a node are strung together in ranges of two to this power.
RANGE_BITS = 12

NODE = ["depth", "x", "y"]


def running(rows: DataFrame, by: list[str], at: str, values: dict[str, Column], fold=F.sum, bits: int = BLOCK_BITS) -> DataFrame:
    """Add for each of ``values`` its total over the rows of the same ``by`` up to this one, in the order of ``at``.

    Totals are made within blocks of ``at``, whose own totals are few, so a group may hold most of the rows.
    ``fold`` may be any aggregate of aggregates.
    """
    rows = rows.withColumn("__block", F.shiftright(at, bits))
    inside = Window.partitionBy(*by, "__block").orderBy(at)
    earlier = Window.partitionBy(*by).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*by, "__block").agg(*(fold(v).alias(f"__{n}") for n, v in values.items()))
    blocks = blocks.select(*by, "__block", *(fold(f"__{n}").over(earlier).alias(f"__{n}") for n in values))
    blocks = blocks.where(F.coalesce(*(F.col(f"__{n}") for n in values)).isNotNull())
    rows = rows.withColumns({n: fold(v).over(inside) for n, v in values.items()}).join(blocks, [*by, "__block"], "left")
    join = (lambda a, b: a.bitwiseXOR(b)) if fold is F.bit_xor else (lambda a, b: a + b)
    totals = {n: join(F.col(n), F.coalesce(F.col(f"__{n}"), F.lit(0))) for n in values}
    return rows.withColumns(totals).drop("__block", *(f"__{n}" for n in values))


def summarise(turns: DataFrame) -> DataFrame:
    """Each turn as ``conv_id``, ``turn``, two hashes ``a`` and ``b`` of its role and text, and the text's bytes as ``size``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null")
    return rows.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )


def number(turns: DataFrame) -> DataFrame:
    """Summarised turns with their ``depth`` in the conversation, from 1, in place of ``turn``.

    Turns without a number come first. Those with the same one follow each other in an order that only depends on what they say.
    """
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    rows = running(stored(placed), ["conv_id"], "__place", {"depth": F.lit(1)}, bits=TASK_BITS)
    return rows.select("conv_id", "depth", "a", "b", "size")


def _nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes with the hashes of their and their parents' beginnings, and where each conversation ends."""
    own = {"a": F.xxhash64("depth", "a", "b"), "b": F.xxhash64("b", "a", "depth")}
    turns = stored(turns.withColumns(own))
    begun = stored(running(turns, ["conv_id"], "depth", {"x": F.col("a"), "y": F.col("b")}, F.bit_xor))
    root = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("x", "y", "a", "b", "size")))
    begun = begun.select(root.columns).union(root)
    nodes = begun.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size"),
        F.first(F.col("x").bitwiseXOR(F.col("a"))).alias("px"), F.first(F.col("y").bitwiseXOR(F.col("b"))).alias("py"),
    )
    last = begun.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    return stored(nodes), last.select("conv_id", "end.*")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with ``n_children`` and ``parent_conv_id``, without the hashes of their parents."""
    above = {"depth": F.col("depth") - 1, "x": F.col("px"), "y": F.col("py")}
    children = nodes.where("depth > 0").select(*(c.alias(n) for n, c in above.items())).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    key, many = ["depth", "px", "py"], nodes.count() / HOT
    # At most HOT nodes can have that many children, so these always fit into memory.
    hot = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    found = nodes.join(hot, key, "left")
    rest = found.where("parent_conv_id is null").drop("parent_conv_id").join(parents.drop("n_children"), key, "left")
    return found.where("parent_conv_id is not null").unionByName(rest).drop("px", "py")


def _links(nodes: DataFrame) -> DataFrame:
    """The tour in pieces: stretches of arcs that never leave a conversation, and which piece comes next.

    A node goes by the least conversation that shares it, so the nodes of one conversation
    form a path. Path ``r`` has two pieces: 2r goes down and up again as far as it can, and
    2r + 1 goes on, after the path, upwards on the one that it hangs from. Paths are
    numbered so that those that hang from one path follow each other, the deepest first.

    Each piece enters the nodes of ``conv_id`` from ``enter_from`` on, ``enters`` of them,
    and leaves those from ``exit_from`` upwards, ``exits`` of them.
    """
    paths = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min(F.struct("depth", "parent_conv_id")).alias("above")
    ).select("conv_id", "top", "bottom", F.col("above.parent_conv_id").alias("on"), (F.col("top") - 1).alias("hook"))
    order = [F.asc_nulls_first("on"), F.desc("hook"), F.asc("conv_id")]
    placed = paths.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    paths = stored(running(stored(placed), [], "__place", {"r": F.lit(1)}, bits=TASK_BITS).drop("__place"))
    ends = paths.where("on is not null").groupBy(F.col("on").alias("conv_id")).agg(
        F.min(F.struct("r", "hook")).alias("first"), F.max(F.struct("r", "hook")).alias("last")
    )
    paths = paths.join(ends, "conv_id", "left")
    length = F.col("bottom") - F.col("top") + 1
    down = paths.select(
        (2 * F.col("r")).alias("id"), F.coalesce(2 * F.col("first.r"), 2 * F.col("r") + 1).alias("next"), "conv_id",
        F.col("top").alias("enter_from"), length.alias("enters"), F.col("bottom").alias("exit_from"),
        F.coalesce(F.col("bottom") - F.col("first.hook"), length).alias("exits"),
    )
    nothing = F.lit(0).cast("long")
    last = paths.where("last is not null").select(
        (2 * F.col("last.r") + 1).alias("id"), (2 * F.col("r") + 1).alias("next"), "conv_id", nothing.alias("enter_from"), nothing.alias("enters"),
        F.col("last.hook").alias("exit_from"), (F.col("last.hook") - F.col("top") + 1).alias("exits"),
    )
    after = paths.select((F.col("r") - 1).alias("r"), F.col("on").alias("next_on"), F.col("hook").alias("next_hook"))
    between = paths.join(after, "r").where(F.col("on") == F.col("next_on")).select(
        (2 * F.col("r") + 1).alias("id"), (2 * F.col("r") + 2).alias("next"), F.col("on").alias("conv_id"), nothing.alias("enter_from"),
        nothing.alias("enters"), F.col("hook").alias("exit_from"), (F.col("hook") - F.col("next_hook")).alias("exits"),
    )
    root = paths.where("on is null").select(
        (2 * F.col("r") + 1).alias("id"), F.lit(None).cast("long").alias("next"), "conv_id", *(nothing.alias(c) for c in down.columns[3:])
    )
    return down.union(last).union(between).union(root)


def rank_list(links: DataFrame) -> DataFrame:
    """For links ``id``, ``next``, ``steps`` of one list: each ``id`` with the sum of ``steps`` from it to the end as ``left``.

    Only the last link has no ``next``. In each round every link adds what its next one
    has summed up and points to where that points, so it reaches twice as far.
    """
    links = stored(links.select("id", "next", F.col("steps").alias("left")))
    for _ in range(links.count().bit_length()):
        ahead = links.select(F.col("id").alias("next"), F.col("next").alias("after"), F.col("left").alias("more"))
        jumped = links.where("next is not null").join(ahead, "next").select("id", F.col("after").alias("next"), (F.col("left") + F.col("more")).alias("left"))
        links = stored(jumped.union(links.where("next is null")))
    return links.select("id", "left")


def _checksums(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in order, with commas between.

    Ids are strung together in ranges first. One task then reads a node's ranges one after
    another, as that checksum must be made, and holds no more than a batch of them.
    """
    ranges = ends.groupBy(*NODE, F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key != node:
                    done.append((node, state.hexdigest()))
                    node, state = key, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield batch_of(done)
        yield batch_of([(node, state.hexdigest())])

    def batch_of(done: list) -> pa.RecordBatch:
        rows = [(*node, checksum) for node, checksum in done if node]
        columns = [pa.array([r[i] for r in rows], pa.string() if i == 3 else pa.int64()) for i in range(4)]
        return pa.RecordBatch.from_arrays(columns, names=[*NODE, "ends_sha256"])

    dealt = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return dealt.select(*NODE, "ids").mapInArrow(digest, "depth long, x long, y long, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of numbered turns; see :func:`shared_beginnings`. ``conversations`` has every ``conv_id``, also those without turns."""
    nodes, ends = _nodes(turns, conversations.select("conv_id").distinct())
    nodes = stored(_with_parents(nodes).join(_checksums(ends), NODE, "left").drop("x", "y").fillna(sha256().hexdigest(), ["ends_sha256"]))
    pieces = stored(_links(nodes))
    left = rank_list(pieces.withColumn("steps", F.col("enters") + F.col("exits")))
    pieces = stored(pieces.join(left, "id").withColumn("start", 2 * F.lit(nodes.count()) - F.col("left")))
    step = F.posexplode(F.sequence(F.lit(1), F.col("n"))).alias("i", "__n")
    down = pieces.where("enters > 0").select("conv_id", "enter_from", "start", F.col("enters").alias("n")).select("*", step)
    up = pieces.where("exits > 0").select("conv_id", "exit_from", (F.col("start") + F.col("enters")).alias("start"), F.col("exits").alias("n")).select("*", step)
    enter = down.select("conv_id", (F.col("enter_from") + F.col("i")).alias("depth"), (F.col("start") + F.col("i")).alias("at"))
    leave = up.select("conv_id", (F.col("exit_from") - F.col("i")).alias("depth"), (F.col("start") + F.col("i")).alias("at"))
    worth = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    )
    nothing = F.lit(0).cast("long")
    arcs = enter.join(worth, ["conv_id", "depth"]).union(leave.select("*", nothing, nothing))
    arcs = running(stored(arcs), [], "at", {"leaves_so_far": F.col("leaf"), "saved_so_far": F.col("saved")})
    subtree = [(F.max(f"{n}_so_far") - F.min(f"{n}_so_far") + F.sum(v)).alias(c) for n, v, c in (("leaves", "leaf", "n_leaves"), ("saved", "saved", "saved_tokens"))]
    sums = arcs.groupBy("conv_id", "depth").agg(*subtree, F.min("at").alias("enter"), F.max("at").alias("exit"))
    return nodes.join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "enter", "exit"
    )


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A beginning is named by the least ``conv_id`` that has it and its ``depth``, the number
    of its turns; the empty one, which all share, has depth 0. ``n_convs`` conversations
    share it, ``n_children`` beginnings are one turn longer, and ``n_leaves`` in its
    subtree have none. ``saved_tokens`` sums over the subtree how many bytes of text
    needn't be read again. ``ends_sha256`` is a checksum of the ids that end there.
    ``enter`` and ``exit`` number the tour: a node lies below another if its numbers lie between that one's.

    A null role or text counts as empty, and turns without a ``conv_id`` are left out.
    Turns are taken in order of ``turn``, null first; repeated rows are turns of their own. No turns give no rows.
    """
    rows = number(summarise(turns))
    return build(rows, rows)
