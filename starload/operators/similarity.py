"""Find pairs of similar sets using MinHash LSH banding (Broder 1997), then verify them exactly.

Large sets are never collected in one place: signatures use aggregations and intersections use joins.
Identical sets are deduplicated to one representative (``kind``), so that large groups of duplicates
don't create oversized buckets in every band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup, pin_and_weigh, tiled_join
from starload.scratch import materialize
from starload.session import get_shuffle_partitions

# Two sets with Jaccard similarity s collide in at least one band with probability 1 - (1 - s^5)^96:
# 95% at s = 0.5 and 99.96% at 0.6, but only 0.003% at 0.05.
_HASHES_PER_BAND = 5
_NUM_BANDS = 96
_ITEMS_PER_CHUNK = 1000

# Fingerprint shared by identical sets: their size and two independent 64-bit digests of their items.
_CONTENT_KEY = ["size", "digest_1", "digest_2"]


def find_similar_sets(memberships: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find pairs of sets with Jaccard similarity of at least ``threshold``, which should be 0.5 or more.

    ``memberships`` has the columns ``set_id`` and ``item``, and may contain duplicates. Returns pairs with
    ``set_a < set_b`` and their exact ``n_shared`` and ``similarity``. Identical sets are always found.
    """
    items = materialize(memberships.select("set_id", "item").distinct())
    digests = [
        F.bit_xor(F.xxhash64("item", F.lit(name))).alias(name)
        for name in _CONTENT_KEY[1:]
    ]
    fingerprints = materialize(
        items.groupBy("set_id").agg(F.count("*").alias("size"), *digests)
    )
    # Represent each group of identical sets by the one with the smallest id.
    unique_sets = fingerprints.groupBy(_CONTENT_KEY).agg(
        F.min("set_id").alias("kind"), F.count("*").alias("n_sets")
    )
    unique_sets, n_bytes = pin_and_weigh(unique_sets)
    representative_items = lookup(
        items.toDF("kind", "item"),
        unique_sets.select("kind", "size"),
        ["kind"],
        "inner",
        n_bytes,
    )
    representative_items = materialize(_repartition_by_set_chunk(representative_items))

    identical_pairs = unique_sets.filter("n_sets > 1").selectExpr(
        "kind kind_a", "kind kind_b", "size n_shared", "1d similarity"
    )
    pairs = materialize(
        _verify_candidates(
            _find_candidate_pairs(representative_items, threshold),
            representative_items,
            threshold,
        ).unionByName(identical_pairs)
    )
    members = materialize(
        lookup(fingerprints, unique_sets, _CONTENT_KEY, table_bytes=n_bytes).select(
            "kind", "set_id"
        )
    )
    for side in ("a", "b"):
        pairs = tiled_join(pairs, members.toDF(f"kind_{side}", side), [f"kind_{side}"])
    return pairs.filter("kind_a <> kind_b OR a < b").select(
        F.least("a", "b").alias("set_a"),
        F.greatest("a", "b").alias("set_b"),
        "n_shared",
        "similarity",
    )


def _repartition_by_set_chunk(representative_items: DataFrame) -> DataFrame:
    """Repartition to co-locate each set's items, splitting large sets into chunks.

    Every item is hashed once per band. Partial aggregation can only reduce those hashes to a few
    minima before the shuffle if a task holds many items from the same set.
    """
    chunk_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / _ITEMS_PER_CHUNK))
    return representative_items.repartition(
        get_shuffle_partitions(representative_items.sparkSession), "kind", chunk_id
    ).sortWithinPartitions("kind")


def _find_candidate_pairs(
    representative_items: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that share an LSH bucket and are close enough in size to reach ``threshold``."""
    min_hashes = (
        F.min(F.xxhash64("item", "band", F.lit(hash_index)))
        for hash_index in range(_HASHES_PER_BAND)
    )
    buckets = materialize(
        representative_items.withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(_NUM_BANDS)))
        )
        .groupBy("kind", "size", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )
    collisions = tiled_join(
        buckets.toDF("kind_a", "size_a", "bucket"),
        buckets.toDF("kind_b", "size_b", "bucket"),
        ["bucket"],
    )
    size_filter = F.least("size_a", "size_b") >= threshold * F.greatest(
        "size_a", "size_b"
    )
    return materialize(
        collisions.filter((F.col("kind_a") < F.col("kind_b")) & size_filter)
        .drop("bucket")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, representative_items: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least ``threshold``."""
    items = representative_items.select("kind", "item")
    intersection_size = F.count("*")
    union_size = F.max(F.col("size_a") + F.col("size_b")) - intersection_size
    return (
        tiled_join(candidates, items.toDF("kind_a", "item"), ["kind_a"])
        .join(items.toDF("kind_b", "item"), ["kind_b", "item"], "left_semi")
        .groupBy("kind_a", "kind_b")
        .agg(
            intersection_size.alias("n_shared"),
            (intersection_size / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
