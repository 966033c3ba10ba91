"""Equi-joins that tolerate arbitrary key skew on the left side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.functions.columns import false_if_null
from ringdesk.session import get_shuffle_partitions
from ringdesk.sources.scratch import materialize, get_materialised_bytes

BROADCAST_SETTING = "spark.ringdesk.join.broadcastBytes"
BROADCAST_BYTES = 64 * 2**20

ROWS_PER_SALT_SETTING = "spark.ringdesk.join.rowsPerSalt"
ROWS_PER_SALT = 100_000

# Hot key detection samples about this many rows for each salt a key needs.
SAMPLED_ROWS_PER_SALT = 50
# Any key beyond the most frequent ones holds under 1/10,000 of the rows and joins unsalted.
MAX_HOT_KEYS = 10_000
# Salts are hash-partitioned, so many are needed per partition to balance the load.
SALTS_PER_PARTITION = 16
# A stream cannot be sampled in advance, so each of its keys gets this many salts.
STREAM_SALTS = 16
# A Bloom filter has 2**20 words of 64 bits, and a key sets three bits of one word.
FILTER_WORD_BITS = 20
BITS_PER_KEY = 3
# Profile column holding the number of input rows that each profile row represents.
ROW_COUNT = "_rows"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `table`, with a broadcast join if it fits and a salted join otherwise.

    `table` is materialised and measured first, so that a small one avoids shuffling `rows`. In
    the salted join each hot key is spread over as many tasks as it needs, and only the rows of
    `table` with a hot key are replicated.

    `how` is inner, left, left_semi or left_anti, and `where` is an extra join condition. Hot keys
    are detected from a sample of `rows`, or from `profile`: a cheaper DataFrame with some or all
    of the join keys, optionally weighted by `ROW_COUNT`. This affects only the partitioning,
    never the result.
    """
    table = materialize(table)
    return prepare_join(rows, table, keys, how, where=where, profile=profile)(table)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup` for an inner, left_semi or left_anti join in which few `rows` have a match.

    If `table` is too large to broadcast, a fixed-size Bloom filter keeps most unmatched rows out
    of the shuffle. Its false positive rate rises beyond roughly ten million keys, but it has no
    false negatives.
    """
    table = materialize(table)
    if get_materialised_bytes(table) > _broadcast_limit(rows.sparkSession):
        key_hash = _key_hash(rows, keys)
        words = build_bloom_filter(table, key_hash)
        if how == "left_anti":
            candidates, unmatched = split_by_bloom_filter(rows, words, key_hash)
            return unmatched.union(lookup(candidates, table, keys, how))
        word_index, mask = _bloom_word_and_mask(key_hash)
        might_match = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        rows = rows.join(F.broadcast(words), might_match, "left_semi")
    return lookup(rows, table, keys, how)


def build_bloom_filter(table: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter over the 64-bit key hashes of `table`, as one row per non-zero word."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    return materialize(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )


def split_by_bloom_filter(
    rows: DataFrame, words: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible Bloom filter matches and definite misses, without a shuffle."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    joined = rows.join(F.broadcast(words), F.col("_word") == word_index, "left")
    might_match = false_if_null(F.col("_bits").bitwiseAND(mask) == mask)
    return joined.filter(might_match).drop(*words.columns), joined.filter(
        ~might_match
    ).drop(*words.columns)


def prepare_join(
    rows: DataFrame,
    size_reference: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    profile: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Plan a `lookup` once and return a join function for tables the size of `size_reference`."""
    if get_materialised_bytes(materialize(size_reference)) <= _broadcast_limit(
        rows.sparkSession
    ):
        return lambda table: _join(rows, F.broadcast(table), keys, how, where)
    return _prepare_salted_join(rows, keys, how, where, profile)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Run the salted join of `lookup` directly, for a table too large to be worth measuring."""
    return _prepare_salted_join(rows, keys, how, None, profile)(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether this materialised table is small enough for `lookup` to broadcast."""
    return get_materialised_bytes(table) <= _broadcast_limit(table.sparkSession)


def _prepare_salted_join(
    rows: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    profile: DataFrame | None,
) -> Callable[[DataFrame], DataFrame]:
    profile = rows if profile is None else profile
    key_hash = _key_hash(rows, [key for key in keys if key in profile.columns])
    hot_keys = None if rows.isStreaming else _find_hot_keys(profile, key_hash)
    if hot_keys is not None and not get_materialised_bytes(hot_keys):
        return lambda table: _join(rows, table.hint("merge"), keys, how, where)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _with_salt_counts(df, key_hash, hot_keys)
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    def join(table: DataFrame) -> DataFrame:
        # Salting by partition ID spreads even identical rows, and is stable across task retries.
        left = with_salt(rows, F.spark_partition_id() % F.col("_salts"))
        right = with_salt(table, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        return _join(left, right.hint("merge"), [*keys, "_salt"], how, where).drop(
            "_salt"
        )

    return join


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so that both sides hash identically."""
    return F.xxhash64(*(F.col(key).cast(dict(rows.dtypes)[key]) for key in keys))


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the bit mask it sets in that word."""
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return F.shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS), mask


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the key hash and salt count of at most `MAX_HOT_KEYS` hot keys."""
    spark = rows.sparkSession
    rows_per_salt = int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    if ROW_COUNT not in rows.columns:
        fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
        rows = rows.sample(fraction, seed=0).withColumn(ROW_COUNT, F.lit(1 / fraction))
    return materialize(
        rows.groupBy(key_hash.alias("_key_hash"))
        .agg(F.ceil(F.sum(ROW_COUNT) / rows_per_salt).alias("_needed"))
        .filter(F.col("_needed") > 1)
        .orderBy(F.desc("_needed"))
        .limit(MAX_HOT_KEYS)
        .select(
            "_key_hash",
            F.least("_needed", F.lit(max_salts)).cast("int").alias("_salts"),
        )
    )


def _with_salt_counts(
    rows: DataFrame, key_hash: Column, hot_keys: DataFrame | None
) -> DataFrame:
    if hot_keys is None:
        return rows.withColumn("_salts", F.lit(STREAM_SALTS))
    return (
        rows.join(F.broadcast(hot_keys), key_hash == F.col("_key_hash"), "left")
        .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
        .drop("_key_hash")
    )
