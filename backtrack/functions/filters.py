"""Filters of fixed size that drop most rows before a join or an aggregation shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Blocks of 64 bits in the filters that choose rows.
BLOCKS = 1 << 18


def probable(df: DataFrame, key: str, wanted: DataFrame, or_null: bool = False, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``wanted``, and a few others.

    A hashed bitmap of at most 16 million bits decides, so what is sent to every task never grows.
    The more keys are wanted, the more other rows pass; a join afterwards makes it exact.
    ``or_null`` lets null keys pass. With ``how='left_anti'``, the rows that aren't chosen.
    """
    slot = lambda h: F.pmod(h, F.lit(BLOCKS))
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 18), F.lit(64)).cast("int"))
    hashed = F.xxhash64(wanted.columns[0])
    name, bits = unused(df, "slot"), unused(df, "bits")
    table = wanted.dropna().select(slot(hashed).alias(name), bit(hashed).alias(bits)).groupBy(name).agg(
        F.bit_or(bits).alias(bits))
    if or_null:
        table = table.union(df.sparkSession.range(1).select(F.lit(-1), F.lit(-1)))
    null, hashed = F.col(key).isNull(), F.xxhash64(key)
    return df.join(
        F.broadcast(table), (F.when(null, -1).otherwise(slot(hashed)) == F.col(name))
        & (null | (F.col(bits).bitwiseAND(bit(hashed)) != 0)), how)
