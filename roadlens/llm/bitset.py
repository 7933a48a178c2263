"""A bit set that filters rows before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: log2 of the number of 64-bit words, at least (128 KB) and at most (8 MB).
LEAST_SLOT_BITS, MOST_SLOT_BITS = 14, 20


def slot_bits_for(keys: int) -> int:
    """Size with some 32 bits a key, within the limits; in a set that is too small for its keys, more rows pass the filter."""
    return min(MOST_SLOT_BITS, max(LEAST_SLOT_BITS, (keys // 2).bit_length()))


def _places(key: Column, slot_bits: int) -> list[tuple[Column, Column]]:
    """Word and bit of the two marks of a key, from different bits of it."""
    part = lambda shift, size: F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << size) - 1)).cast("int")
    return [(part(64 - slot_bits, slot_bits), part(0, 6)), (part(12, slot_bits), part(6, 6))]


def bit_set(keys: DataFrame, key_col: str, slot_bits: int = LEAST_SLOT_BITS) -> DataFrame:
    """One row with an array of longs that has two bits set for every key (a well-mixed long)."""
    marks = F.array(*[F.struct(slot.cast("long").alias("id"), bit.alias("bit")) for slot, bit in _places(F.col(key_col), slot_bits)])
    bits = (keys.where(F.col(key_col).isNotNull()).select(F.inline(marks)).groupBy("id")
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits")))
    return (keys.sparkSession.range(1 << slot_bits).join(bits, "id", "left")
            .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
            .select(F.col("all.bits").alias("held")))


def maybe_held(held: Column, key: Column, slot_bits: int = LEAST_SLOT_BITS) -> Column:
    """False only if ``key`` isn't in the set."""
    first, second = (F.getbit(F.get(held, slot), bit) == 1 for slot, bit in _places(key, slot_bits))
    return first & second
