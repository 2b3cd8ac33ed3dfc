"""Bottom-k sketches of documents, with built-in functions only.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's lower-cased word shingles. It is a
uniform sample of the shingles that all texts draw alike, so sketches can be compared and merged. Estimates are
exact for fewer than ``k`` shingles, and beyond that have a standard error of about ``1 / sqrt(k)`` at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.columns import eval_once
from starload.llm.words import word_array

SKETCH_SIZE = 128
_MAX_HASH = (1 << 63) - 1


def with_fingerprint(
    documents: DataFrame,
    text: str = "text",
    into: str = "sketch",
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
) -> DataFrame:
    """Add the sketch of each whole text as the column ``into``, replacing one of that name.

    A null, empty or blank text has the empty sketch, and a text shorter than a shingle is one shingle. Every row
    is sketched on its own, without a shuffle: equal texts get equal sketches, repeated rows and other columns
    stay, and no rows give no rows.
    """
    return documents.withColumn(into, bottom_k_sketch(F.col(text), k, shingle_words))


def bottom_k_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    def shingle_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda at: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, at, shingle_words)), 1
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    word_hashes = F.transform(word_array(F.lower(text)), lambda word: F.xxhash64(word))
    return _k_smallest_distinct(eval_once(word_hashes, shingle_hashes), k)


def merge_sketches(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both sets. Parts that overlap by one word less than a shingle merge into their whole."""
    return _k_smallest_distinct(F.concat(first, second), k)


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], sketch: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches of each key, however many parts it has: a task passes on at most ``k`` hashes per key."""
    hashes = parts.select(
        F.struct(*keys).alias("key"), F.explode_outer(sketch).alias("hash")
    ).distinct()
    place = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("hash").asc_nulls_last())
    )
    smallest = hashes.withColumn("place", place).filter(F.col("place") <= k)
    merged = smallest.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged.select("key.*", F.col("hashes").alias(sketch))


def estimate_jaccard(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of both texts' shingles that they have in common; 1 if both have none."""
    sampled = _count_comparable_hashes(first, second, k) + _count_comparable_hashes(
        second, first, k
    )
    return eval_once(
        _intersection_size(first, second),
        lambda common: F.coalesce(F.try_divide(common, sampled - common), F.lit(1.0)),
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has.

    It is 1 for an empty part, and null for one so much smaller than the whole that none of it was sampled there.
    """
    share = F.try_divide(
        _intersection_size(part, whole), _count_comparable_hashes(part, whole, k)
    )
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """An unbiased estimate of the number of distinct shingles."""
    estimate = (k - 1) * float(_MAX_HASH) / (F.get(sketch, k - 1) + 1.0)
    return F.coalesce(estimate, F.size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """The sketch as a text of 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(digits: Column) -> Column:
    hashes = F.regexp_extract_all(digits, F.lit(".{16}"), 0)
    return F.transform(hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def _k_smallest_distinct(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _intersection_size(first: Column, second: Column) -> Column:
    return F.size(F.array_intersect(first, second))


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """How many hashes are small enough that the other sketch would hold them if its text did."""
    return F.size(
        F.filter(
            sketch,
            lambda value: value <= F.coalesce(F.get(other, k - 1), F.lit(_MAX_HASH)),
        )
    )
