"""Pairwise comparison within arbitrarily large groups, split into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.session import get_shuffle_partitions


def with_tiles(
    members: DataFrame, keys: Sequence[str], weight: Column, block_weight: int
) -> DataFrame:
    """Replicate rows to tiles so that each pair in a group is compared exactly once if either row is ``inner``.

    A group weighing at most twice ``block_weight`` is a single tile. In larger groups, inner and outer rows are
    hash-partitioned by ``id`` into separate blocks, and a tile is an inner block, alone or paired with a later
    block. Adds the row's ``block`` and the tile's ``low_block`` and ``high_block``.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight),
            F.count_if(condition),
        )

    is_inner = F.col("inner")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    group_sizes = members.groupBy(*keys).agg(
        F.sum(weight).alias("weight"),
        count_blocks(is_inner).alias("n_inner"),
        count_blocks(~is_inner).alias("n_outer"),
    )
    large_groups = group_sizes.filter(F.col("weight") > 2 * block_weight).drop("weight")
    id_hash = F.xxhash64("id")
    block = F.when(is_inner, F.pmod(id_hash, n_inner)).otherwise(
        n_inner + F.pmod(id_hash, n_outer)
    )
    n_tiles = F.coalesce(
        F.when(is_inner, n_inner + n_outer).otherwise(n_inner), F.lit(1)
    )
    return (
        lookup(members, large_groups, keys)
        .withColumn("block", F.coalesce(block, F.lit(0)))
        .withColumn(
            "partner",
            F.explode(
                F.when(n_tiles > 0, F.sequence(F.lit(0).cast("bigint"), n_tiles - 1))
            ),
        )
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("n_inner", "n_outer", "partner")
    )


def compare_tiles(
    tiled: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with each tile's rows, sorted by ``id``, and masks selecting the left and right sides.

    Where the masks overlap, ``compare`` is responsible for processing each pair only once.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        blocks = tile["block"].to_numpy()
        left_mask = (blocks == tile["low_block"][0].as_py()) & tile["inner"].to_numpy()
        return compare(tile, left_mask, blocks == tile["high_block"][0].as_py())

    tile_keys = [*keys, "low_block", "high_block"]
    repartitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(compare_tile, schema)
