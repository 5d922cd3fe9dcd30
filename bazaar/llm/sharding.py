"""Placing rows in shards by jump consistent hashing.

A shard follows from the key and the number of shards alone: there is no ring table
to keep, and with one more shard a row either stays where it is or moves to the new one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOW_32 = 0xFFFFFFFF
#: Multiplier of the published algorithm's 64-bit generator, as two halves of 32 bits.
MULTIPLIER_HIGH, MULTIPLIER_LOW = divmod(2862933555777941757, 1 << 32)
#: Rows of one shard are numbered within so many groups, each small enough for one task.
GROUPS = 1024
#: Equal rows are laid out again so many at a time.
RUN = 10_000


def _product(a: Column, b: int) -> tuple[Column, Column]:
    """High and low 32 bits of a * b for unsigned 32-bit numbers, without overflow."""
    low, high = a.bitwiseAND(F.lit(0xFFFF)) * F.lit(b), F.shiftrightunsigned(a, 16) * F.lit(b)
    total = low.bitwiseAND(F.lit(LOW_32)) + F.shiftleft(high.bitwiseAND(F.lit(0xFFFF)), 16)
    carried = F.shiftrightunsigned(low, 32) + F.shiftrightunsigned(high, 16) + F.shiftrightunsigned(total, 32)
    return carried, total.bitwiseAND(F.lit(LOW_32))


def _step(state: Column, shards: int) -> Column:
    """One jump: the next 64-bit random number, and the shard that it leads to."""
    low_high, low = _product(state["low"], MULTIPLIER_LOW)
    high = low_high + _product(state["high"], MULTIPLIER_LOW)[1] + _product(state["low"], MULTIPLIER_HIGH)[1]
    plus_one = low + F.lit(1)
    next_low = plus_one.bitwiseAND(F.lit(LOW_32))
    next_high = (high + F.shiftrightunsigned(plus_one, 32)).bitwiseAND(F.lit(LOW_32))
    random = F.shiftrightunsigned(next_high, 1) + F.lit(1)
    target = ((state["next"] + F.lit(1)).cast("double") * (F.lit(float(1 << 31)) / random.cast("double"))).cast("long")
    jumped = F.struct(next_high.alias("high"), next_low.alias("low"), state["next"].alias("shard"), target.alias("next"))
    return F.when(state["next"] < F.lit(shards), jumped).otherwise(state)


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit integer key. A null key counts as 0.

    The number of jumps is about the logarithm of ``shards``. A few steps more than
    that settle nearly all keys; the rest take as many as there can be.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(F.lit(LOW_32)).alias("low"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )

    def after(steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, lambda state, _: _step(state, shards))

    usual = min(shards, 8 + math.ceil(3 * math.log(shards)))
    settled = after(usual)
    if usual == shards:
        return settled["shard"].cast("int")
    return F.when(settled["next"] >= F.lit(shards), settled["shard"]).otherwise(after(shards)["shard"]).cast("int")


def place(rows: DataFrame, key: str, shards: int, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's ``shard``, and its ``slot``: its place in the shard, from 0 without gaps.

    Rows of a shard are numbered by the hash of their values, in many groups at once,
    so no task handles a shard. Equal rows are counted first and laid out again at the
    end: a row that makes up a third of the table travels once for each task. Existing
    columns of the two names are replaced. An empty table stays empty.
    """
    rows = rows.select(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in (shard.lower(), slot.lower())))
    names = rows.columns
    kinds = {
        "n": "__copies", "group": "__group", "hash": "__hash", "from": "__from", "of": "__shard",
    }
    digest = F.xxhash64(*(F.col(f"`{c}`") for c in names))
    counted = (
        rows.groupBy(*(F.col(f"`{c}`") for c in names))
        .agg(F.count(F.lit(1)).alias(kinds["n"]))
        .withColumn(kinds["of"], jump_hash(F.col(f"`{key}`"), shards))
        .withColumn(kinds["hash"], digest)
        .withColumn(kinds["group"], F.pmod(F.col(kinds["hash"]), F.lit(GROUPS)).cast("int"))
    )
    by_group = [kinds["of"], kinds["group"]]
    before = Window.partitionBy(kinds["of"]).orderBy(kinds["group"]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.groupBy(*by_group)
        .agg(F.sum(kinds["n"]).alias("__size"))
        .select(*by_group, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias(kinds["from"]))
    )
    # At most shards x GROUPS small rows.
    placed = counted.join(F.broadcast(offsets) if shards <= 64 else offsets, by_group)
    earlier = Window.partitionBy(*by_group).orderBy(kinds["hash"], *(F.col(f"`{c}`") for c in names))
    first = F.coalesce(F.sum(kinds["n"]).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = F.col("__first") + F.col(kinds["n"]) - 1
    run = F.col("__run")
    return (
        placed.withColumn("__first", F.col(kinds["from"]) + first)
        .withColumn("__last", last)
        .withColumn("__run", F.explode(F.sequence(F.col("__first"), F.col("__last"), F.lit(RUN).cast("long"))))
        .select(
            *(F.col(f"`{c}`") for c in names),
            F.col(kinds["of"]).alias(shard),
            F.explode(F.sequence(run, F.least(run + F.lit(RUN - 1), F.col("__last")))).alias(slot),
        )
    )
