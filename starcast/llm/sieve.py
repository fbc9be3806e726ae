"""A Bloom filter that drops most unmatched rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starcast.llm.tables import unused_column_name

_KEYS_PER_MASK = 8
_MAX_MASKS = 2**20


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, key_count: int
) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``join_key`` may have a match in ``build_df``.

    Each of the ``key_count`` build-side keys sets one bit in a broadcast table of 64-bit masks.
    There are no false negatives, and the false positive rate is about 1/8. The table size is capped,
    so the rate rises beyond eight million keys; the downstream join removes the false positives.
    """
    bucket_col = unused_column_name(probe_df)
    key_hash = xxhash64(join_key)
    bucket = shiftrightunsigned(key_hash, 6) % min(
        key_count // _KEYS_PER_MASK + 1, _MAX_MASKS
    )
    bit = _bit_mask(key_hash.bitwiseAND(63))
    masks = build_df.groupBy(bucket.alias(bucket_col)).agg(
        bit_or(bit).alias(f"{bucket_col}mask")
    )
    might_contain = (col(bucket_col) == bucket) & (
        col(f"{bucket_col}mask").bitwiseAND(bit) != 0
    )
    return probe_df.join(broadcast(masks), might_contain, "left_semi")


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
