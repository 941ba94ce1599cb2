"""A many-to-one lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from parcelcast.runtime import materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 2000

_WORD_BYTES = 8


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``facts_df`` to ``lookup_df``, which must have one row per key; ``how`` is ``inner`` or ``left``.

    A lookup table of at most ``broadcast_bytes`` is broadcast in full. Otherwise, only the rows for the
    ``HOT_KEYS`` most frequent keys are broadcast, so their fact rows are joined without a shuffle. The rest
    use a sort-merge join, where no key can account for more than ``1 / HOT_KEYS`` of all fact rows.
    """
    join_keys = list(join_keys)
    lookup_df = materialize(lookup_df)
    if measure_size_bytes(lookup_df) <= broadcast_bytes:
        return facts_df.join(broadcast(lookup_df), join_keys, how)

    facts_df = materialize(facts_df)
    top_key_counts = (
        facts_df.groupBy(*join_keys).count().orderBy(desc("count")).limit(HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_key_counts.select(*join_keys)))
    hot_lookup_df = broadcast(lookup_df.join(hot_keys, join_keys, "left_semi"))
    broadcast_joined_df = facts_df.join(hot_keys, join_keys, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    merge_joined_df = facts_df.join(hot_keys, join_keys, "left_anti").join(
        lookup_df.hint("merge"), join_keys, how
    )
    return broadcast_joined_df.unionByName(merge_joined_df)


def measure_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its size in bytes. Supports numeric, string, struct and numeric array columns."""
    row_bytes = sum(
        _value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = array_size(value) * _WORD_BYTES
    elif isinstance(data_type, StringType):
        payload_bytes = octet_length(value)
    else:
        return lit(_WORD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _WORD_BYTES
