"""Separating unique rows from possible duplicates without shuffling the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from patronage.sources.scratch import materialize

# Caps the broadcast Bloom filter at 2**20 slots. More duplicates only add false positives.
_SLOT_BITS = 20


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and those that may be duplicates.

    ``key`` is a parent key followed by a child ID. Only a row count and a bitmask of hashed child
    IDs are shuffled per parent. Parents with more rows than set bits are added to a Bloom filter,
    which allows false positives but no false negatives. ``rows`` is read several times and must
    not change between reads.
    """
    *parent_key, child_key = key
    may_have_duplicates = count("*") > bit_count(
        bit_or(_hash_to_bitmask(xxhash64(child_key)))
    )
    candidate_keys = (
        rows.groupBy(*parent_key)
        .agg(may_have_duplicates.alias("has_repeats"))
        .filter("has_repeats")
    )
    digest = xxhash64(*parent_key)
    slot = shiftrightunsigned(digest, 64 - _SLOT_BITS)
    first_bit, second_bit, third_bit = (
        _hash_to_bitmask(shiftright(digest, shift)) for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = materialize(
        candidate_keys.groupBy(slot.alias("_slot")).agg(bit_or(bitmask).alias("_marks"))
    )
    is_candidate = (slot == bloom_filter["_slot"]) & (
        bloom_filter["_marks"].bitwiseAND(bitmask) == bitmask
    )
    return (
        rows.join(broadcast(bloom_filter), is_candidate, "left_anti"),
        rows.join(broadcast(bloom_filter), is_candidate, "left_semi"),
    )


def _hash_to_bitmask(digest: Column) -> Column:
    bit_index = pmod(digest, lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
