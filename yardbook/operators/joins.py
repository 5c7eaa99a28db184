"""Join helpers that enable skew join optimization or avoid shuffling a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in :func:`split_by_bloom_filter`. Each key sets bits in one word.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A lookup just aggregated by its keys does not, because its partitioning
    is reused. Using a struct as the join key gives the lookup its own shuffle and prevents
    downstream stages from inheriting the skewed partitioning. There is no broadcast hint: Spark
    chooses a broadcast join when runtime statistics show that the lookup is small enough.
    """
    keyed_lookup = lookup.withColumn("_key", F.struct(*keys)).drop(*keys)
    return df.join(keyed_lookup, F.struct(*keys) == F.col("_key"), how).drop("_key")


def filter_to_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``table`` to ``batch``, keeping rows whose ``keys`` occur in the batch.

    An outer or anti join from the batch would shuffle the whole table, because the preserved side
    cannot be broadcast. This semi join can broadcast the batch whenever it is small enough. Batch
    keys are deduplicated first, so a hot key in the batch causes no skew. The key struct differs
    from the one in :func:`join_lookup`, so downstream stages do not reuse this partitioning.
    """
    join_key = F.struct(F.struct(*keys).alias("keys"))
    batch_keys = batch.select(*keys).distinct().select(join_key.alias("_wanted"))
    return table.join(batch_keys, join_key == F.col("_wanted"), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates whose ``key`` may be in ``batch`` and definite non-matches.

    Only the candidates need an exact join or comparison, so most rows are never shuffled.
    The batch keys are broadcast as a Bloom filter of bounded size, so a very large batch only
    increases the false positive rate. Matching is null-safe.
    """
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_FILTER_WORDS))
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = probed.filter(might_contain)
    unmatched = probed.filter(~might_contain)
    return candidates.drop(*bloom_filter.columns), unmatched.drop(*bloom_filter.columns)
