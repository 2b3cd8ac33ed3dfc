"""Skew-tolerant joins that broadcast based on measured table size and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from starload.functions.numbers import zero_if_null
from starload.scratch import materialize, materialize_with_metrics
from starload.session import get_shuffle_partitions

MAX_BROADCAST_BYTES_KEY = "spark.starload.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Hot keys are split until no split has more rows than a quarter of an average shuffle partition.
_SPLITS_PER_PARTITION = 4
_TILE_ROWS = 1000
# Bloom filter size in 64-bit words. With five million keys, the false positive rate is about 1 in 70.
_BLOOM_FILTER_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The table is materialized and its
    size estimated, unless the caller has done so and passes ``table_bytes``. If it fits the broadcast
    limit, ``rows`` is not shuffled. Otherwise, an extra scan of the join keys in ``rows`` finds the
    hot keys to salt, so materialize ``rows`` first if it is expensive to compute.
    """
    if table_bytes is None:
        table, table_bytes = pin_and_weigh(table)
    if table_bytes <= get_broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(table), list(on), how)
    return _salted_join(rows, table, on, how)


def selective_semi_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi join when few ``rows`` match. Only likely matches are shuffled, regardless of table size."""
    table, table_bytes = pin_and_weigh(table.select(*on))
    if table_bytes > get_broadcast_limit(rows.sparkSession):
        hashes = table.select(_key_hash(rows, on))
        rows = materialize(
            flag_join_candidates(rows, on, hashes, "_candidate")
            .filter("_candidate")
            .drop("_candidate")
        )
    return lookup(rows, table, on, "left_semi", table_bytes)


def flag_join_candidates(
    rows: DataFrame, on: Sequence[str], hashes: DataFrame, flag_column: str
) -> DataFrame:
    """Flag every row whose join key's ``xxhash64`` is in ``hashes``, with occasional false positives.

    ``rows`` is not shuffled. The hashes are broadcast as a Bloom filter of bounded size, so adding more
    only raises the false positive rate.
    """
    key_hash = F.col("_key_hash")
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = materialize(
        hashes.toDF("_key_hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    joined = rows.withColumn("_key_hash", F.xxhash64(*on)).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    return joined.withColumn(
        flag_column, zero_if_null("_bits").bitwiseAND(mask) == mask
    ).drop("_key_hash", "_word", "_bits")


def find_missing_members(
    members: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti join the already distinct ``members`` to ``existing``, whose keys are deduplicated before the shuffle."""
    return members.join(existing.select(*on).distinct(), list(on), "left_anti")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    The matches for a hot key are split into tiles of about a thousand rows per side, which
    are distributed across the cluster. Both inputs are scanned twice.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    tile_counts = tagged_keys.groupBy(*on).agg(
        F.ceil(F.count_if("_left") / _TILE_ROWS).alias("_across"),
        F.ceil(F.count_if(~F.col("_left")) / _TILE_ROWS).alias("_down"),
    )
    tile_counts, n_bytes = pin_and_weigh(
        tile_counts.filter(F.col("_across") + F.col("_down") > 2)
    )
    if not n_bytes:
        return left.join(right, list(on))

    def assign_tiles(df: DataFrame, split_axis: str, replica_axis: str) -> DataFrame:
        n_splits, n_replicas = (
            F.greatest(name, F.lit(1)) for name in (split_axis, replica_axis)
        )
        return (
            lookup(df, tile_counts, on, table_bytes=n_bytes)
            .withColumn(split_axis, F.pmod(F.xxhash64(*df.columns), n_splits))
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0).cast("bigint"), n_replicas - 1)),
            )
            .repartition(
                get_shuffle_partitions(df.sparkSession), *on, "_across", "_down"
            )
        )

    joined = assign_tiles(left, "_across", "_down").join(
        assign_tiles(right, "_down", "_across"), [*on, "_across", "_down"]
    )
    return joined.drop("_across", "_down")


def pin_and_weigh(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and return it with its estimated uncompressed size in bytes (0 means empty)."""
    materialized, metrics = materialize_with_metrics(
        table, n_bytes=estimate_total_bytes(table)
    )
    return materialized, metrics["n_bytes"]


def estimate_total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression estimating the bytes the table's rows occupy in a hash table."""
    row_bytes = F.lit(16 + 8 * len(table.columns)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zero_if_null(F.octet_length(field.name))
        elif isinstance(field.dataType, (StructType, ArrayType, MapType)):
            row_bytes += zero_if_null(F.octet_length(F.to_json(field.name)))
    return zero_if_null(F.sum(row_bytes))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if the session has broadcast joins disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join by salting the hot keys in ``rows`` and replicating the matching ``table`` rows for each salt."""
    key_hash = _key_hash(rows, on)
    hot_keys, n_bytes = pin_and_weigh(_find_hot_keys(rows, key_hash))
    if not n_bytes:
        return rows.join(table, list(on), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(_deterministic_salt(rows), n_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting to the types in ``rows``, so both sides produce the same hash."""
    return F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType.simpleString()) for name in on)
    )


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that, unlike a random one, is stable across task retries.

    The partition id separates identical rows in different partitions. Only integer, date and string
    columns are hashed, because a floating-point sum may differ in its last digit when recomputed.
    """
    stable_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (IntegralType, DateType, StringType))
    ]
    return F.hash(F.spark_partition_id(), *stable_columns)


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hashes of the hot keys, each with a salt count proportional to its row count.

    Each hot key has more than ``1 / n_splits`` of the rows, so there are fewer than ``n_splits`` of them
    and the result is always small enough to broadcast.
    """
    n_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(key_hash.alias("_key_hash")).count()
    n_salts = F.ceil(
        F.col("count") / key_counts.agg(F.sum("count")).scalar() * n_splits
    )
    return key_counts.select("_key_hash", n_salts.cast("int").alias("_n_salts")).filter(
        "_n_salts > 1"
    )
