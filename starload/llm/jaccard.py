"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles, using parity sketches.

1. Prefilter: each document shuffles a few bytes per sketch segment to a hash bucket. Documents that share too few
   segments with the rest of the corpus cannot match and are pruned, which removes most of them. Identical shingle
   sets are deduplicated to one representative.
2. Prefix filter: the remaining documents are joined on their rarest segments, using just enough that every matching
   pair shares one. Boilerplate lines and passages sort last, so they generate few candidates.
3. Verify: joined documents form candidate groups. Each task filters one block of a group by Hamming distance,
   verifies pairs on the full shingle sets, and returns a spanning forest. This connects a large cluster of
   near-duplicates at a cost linear in its size.
4. Compare across blocks: in candidate groups with several blocks, documents outside the largest connected component
   are compared with all members, tile by tile, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starload.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    batch_slices,
    find_run_starts,
    splitmix64,
    to_list_array,
)
from starload.llm.parity import (
    ShingleSets,
    compute_segment_signatures,
    build_shingle_sets,
    find_spanning_links,
)
from starload.llm.tasks import prepare_session, split_record_batches, text_or_empty
from starload.llm.tiles import compare_tiles, with_tiles
from starload.operators.components import with_connected_component
from starload.operators.joins import lookup, pin_and_weigh
from starload.scratch import materialize, materialize_with_metrics
from starload.session import get_shuffle_partitions

_SEGMENTS_PER_BUCKET = 1 << 20
_SHINGLES_PER_BATCH = 1 << 19
# Minimum weight of a set, in shingles. This bounds a block's row count as well as its size in bytes.
_MIN_WEIGHT = 1024
# First-pass blocks are only compared internally, so they can be smaller, which improves parallelism.
_FIRST_BLOCKS_PER_BLOCK = 8
# Sentinel key for a segment that is already known to be shared.
_SHARED = 0


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles`` (the number of distinct shingles in its full
    ``text``) and ``component_id`` (the minimum id in its connected component). The result is exact apart from 64-bit
    shingle hash collisions. The threshold is inclusive. Thresholds below about 0.7 make the join slow.

    Text shorter than a shingle counts as one shingle. Rows with null, empty or blank text are never linked. Rows
    with a null id are never linked either, and get a null component. Rows with the same id share a component. Other
    columns are ignored. Empty input returns an empty result.
    """
    if not 0.5 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0.5 and at most 1, and shingle_words positive"
        )
    prepare_session(documents.sparkSession)
    join = _JaccardJoin(Fraction(threshold).limit_denominator(10**6), shingle_words)
    texts_df = documents.select(
        F.col("doc_id").cast("bigint").alias("id"), text_or_empty("text").alias("text")
    )
    stats_df = texts_df.mapInArrow(
        join.measure, "id bigint, size bigint, digest binary, needs array<bigint>"
    )
    stats_df, metrics = materialize_with_metrics(
        stats_df, size=F.coalesce(F.sum("size"), F.lit(0))
    )

    candidates_df = _filter_by_shared_segments(
        texts_df.filter(F.isnotnull("id")), stats_df, metrics["size"], join
    )
    canonical_df, canonical_bytes = pin_and_weigh(
        candidates_df.groupBy("digest", "size").agg(F.min("id").alias("first"))
    )
    exact_links_df = lookup(
        candidates_df, canonical_df, ["digest", "size"], table_bytes=canonical_bytes
    ).select("id", "first")
    sizes_df = canonical_df.groupBy(F.col("first").alias("id")).agg(
        F.sum("size").alias("size")
    )
    canonical_texts_df = lookup(texts_df, sizes_df, ["id"], "left_semi").distinct()
    shingle_sets_df = materialize(
        canonical_texts_df.mapInArrow(join.sets, "id bigint, set array<bigint>")
    )
    members_df = materialize(
        lookup(_build_candidate_groups(shingle_sets_df, join), sizes_df, ["id"])
    )
    links_df = _verify_links(members_df, shingle_sets_df, join, block_shingles).union(
        exact_links_df
    )
    nodes_df = stats_df.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles")
    )
    return with_connected_component(nodes_df, "doc_id", links_df, "component_id")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group from `find_near_duplicate_groups`, with all columns.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups_df = find_near_duplicate_groups(documents, threshold, shingle_words).filter(
        F.isnotnull("doc_id")
    )
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_counts_df = groups_df.groupBy(F.col("doc_id").alias("id"), is_canonical).count()
    duplicate_ids_df, metrics = materialize_with_metrics(
        id_counts_df.filter("NOT is_first OR count > 1"), repeats=F.count_if("is_first")
    )
    keyed_df = documents.select(
        F.col("doc_id").cast("bigint").alias("id"), F.struct("*").alias("row")
    )
    deduped_df = lookup(keyed_df, duplicate_ids_df.select("id"), ["id"], "left_anti")
    if metrics["repeats"]:
        ties_df = lookup(
            keyed_df,
            duplicate_ids_df.filter("is_first").select("id"),
            ["id"],
            "left_semi",
        )
        deduped_df = deduped_df.unionByName(
            ties_df.groupBy("id").agg(
                F.min_by("row", F.struct("row.text")).alias("row")
            )
        )
    return deduped_df.select("row.*")


def _filter_by_shared_segments(
    texts_df: DataFrame, stats_df: DataFrame, n_shingles: int, join: _JaccardJoin
) -> DataFrame:
    """Keep documents that, in at least one band, share enough segments with the rest of the corpus to have a match."""
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    n_buckets = max(n_shingles // _SEGMENTS_PER_BUCKET, n_partitions)
    # Bucket payloads depend on which rows share a batch, so row order must be deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions("id", "text")
    payloads_df = sorted_df.mapInArrow(
        partial(join.parcels, n_buckets), "bucket bigint, keys binary, ids binary"
    )
    shared_df = (
        payloads_df.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_shared, "id bigint, guest boolean")
    )
    is_secondary = F.col("guest")
    counts_df = shared_df.groupBy("id").agg(
        F.count_if(~is_secondary).alias("at_home"),
        F.count_if(is_secondary).alias("as_guest"),
    )
    has_min_overlap = "size > 0 AND (at_home >= needs[0] OR as_guest >= needs[1])"
    return materialize(
        stats_df.join(counts_df, "id")
        .filter(has_min_overlap)
        .select("id", "size", "digest")
    )


def _build_candidate_groups(
    shingle_sets_df: DataFrame, join: _JaccardJoin
) -> DataFrame:
    """Assign each ``id`` to candidate groups (``hood``) so that every matching pair shares at least one group.

    Uses prefix filtering: given a global segment order, a document can drop its last ``need - 1`` shared segments
    and still keep the first one it has in common with any match. Documents sharing a segment are grouped under their
    minimum id (the pivot), and each pivot is then mapped to its own minimum pivot, so a large cluster produces few
    candidate groups.
    """
    probes_df = shingle_sets_df.mapInArrow(
        join.probes, "id bigint, need bigint, signature bigint"
    )
    frequencies_df = probes_df.groupBy("signature").agg(
        F.count("*").alias("n"), F.min("id").alias("pivot")
    )
    frequency_window = Window.partitionBy("id", "need").orderBy(
        F.desc("n"), "signature"
    )
    # Materializing the counts forces a new shuffle, which lets Spark split partitions skewed by frequent segments.
    shared_df = probes_df.join(materialize(frequencies_df.filter("n > 1")), "signature")
    ranked_df = shared_df.withColumn("rank", F.row_number().over(frequency_window))
    pivots_df = materialize(
        ranked_df.filter("rank >= need").select("pivot", "id").distinct()
    )
    parents_df = pivots_df.groupBy("id").agg(F.min("pivot")).toDF("pivot", "home")
    return (
        lookup(pivots_df, parents_df, ["pivot"])
        .select(F.coalesce("home", "pivot").alias("hood"), "id")
        .distinct()
    )


def _verify_links(
    members_df: DataFrame,
    shingle_sets_df: DataFrame,
    join: _JaccardJoin,
    block_shingles: int,
) -> DataFrame:
    def find_tile_links(tiles_df: DataFrame) -> DataFrame:
        return materialize(
            compare_tiles(
                tiles_df.join(shingle_sets_df, "id"),
                ["hood"],
                join.compare,
                "id bigint, other bigint",
            )
        )

    def assign_block(seed: int) -> Column:
        return F.coalesce(F.pmod(F.xxhash64(F.lit(seed), "id"), "n_blocks"), F.lit(0))

    weight = F.greatest("size", F.lit(_MIN_WEIGHT))
    n_blocks = F.least(
        F.ceil(F.sum(weight) * _FIRST_BLOCKS_PER_BLOCK / block_shingles),
        F.floor(F.count("*") / 2),
    )
    large_groups_df, large_groups_bytes = pin_and_weigh(
        members_df.groupBy("hood")
        .agg(n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    # Hash each member of a large group to two blocks, so the overlap connects components across blocks.
    blocks_df = lookup(
        members_df, large_groups_df, ["hood"], table_bytes=large_groups_bytes
    )
    blocks_df = blocks_df.select(
        "hood",
        "id",
        F.explode(F.array_distinct(F.array(assign_block(1), assign_block(2)))).alias(
            "block"
        ),
    )
    diagonal_tile_cols = {
        "low_block": F.col("block"),
        "high_block": F.col("block"),
        "inner": F.lit(True),
        "group": F.col("id"),
    }
    links_df = find_tile_links(blocks_df.withColumns(diagonal_tile_cols))
    if not large_groups_bytes:
        return links_df

    components_df = materialize(
        with_connected_component(
            lookup(
                members_df, large_groups_df, ["hood"], "left_semi", large_groups_bytes
            ),
            "id",
            links_df,
            "group",
        )
    )
    component_sizes = components_df.groupBy("hood", "group").count().groupBy("hood")
    largest_df = component_sizes.agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.count("*").alias("n_groups"),
    )
    unresolved_df = lookup(
        components_df, largest_df.filter("n_groups > 1"), ["hood"], "inner"
    )
    unresolved_df = unresolved_df.withColumn(
        "inner", F.col("group") != F.col("largest")
    )
    return links_df.union(
        find_tile_links(with_tiles(unresolved_df, ["hood"], weight, block_shingles))
    )


def _shared(parcels: pa.Table) -> pa.Table:
    """Return the document id for each shared segment in a bucket. Key collisions only add extra candidates."""
    keys = [
        np.frombuffer(payload, np.uint32) for payload in parcels["keys"].to_pylist()
    ]
    id_deltas = (
        pa.decompress(payload, 8 * len(row_keys), "zstd")
        for payload, row_keys in zip(parcels["ids"].to_pylist(), keys)
    )
    ids = np.concatenate(
        [np.cumsum(np.frombuffer(deltas, np.int64)) for deltas in id_deltas]
    )
    keys, is_secondary = np.divmod(np.concatenate(keys), 2)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = (counts[inverse] > 1) | (keys == _SHARED)
    return pa.table(
        {"id": ids[is_shared], "guest": is_secondary[is_shared].astype(bool)}
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Executor-side steps of the Jaccard join."""

    threshold: Fraction
    shingle_words: int

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in self._shingled(batches):
            digests = [
                xxh3_128_digest(hashes)
                for hashes in np.split(
                    sets.hashes, lengths_to_offsets(sets.sizes)[1:-1]
                )
            ]
            min_overlaps = np.column_stack(
                [
                    compute_segment_signatures(sets, self.threshold, is_secondary).needs
                    for is_secondary in (False, True)
                ]
            )
            min_overlaps = to_list_array(min_overlaps.ravel(), np.full(len(ids), 2))
            yield pa.record_batch(
                {
                    "id": ids,
                    "size": sets.sizes,
                    "digest": digests,
                    "needs": min_overlaps,
                }
            )

    def parcels(
        self, n_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per batch and bucket, packing 31 bits per signature, a secondary-band flag and document ids."""
        for ids, sets in self._shingled(batches):
            primary, secondary = (
                compute_segment_signatures(sets, self.threshold, is_secondary)
                for is_secondary in (False, True)
            )
            signatures = np.append(primary.signatures, secondary.signatures)
            doc_ids = ids.to_numpy()[np.append(primary.rows, secondary.rows)]
            secondary_mask = np.arange(len(doc_ids)) >= len(primary.rows)
            yield _bucket_signatures(signatures, doc_ids, secondary_mask, n_buckets)

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in self._shingled(batches):
            hashes = to_list_array(sets.hashes.view(np.int64), sets.sizes)
            yield pa.record_batch({"id": ids, "set": hashes}).filter(sets.sizes > 0)

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                batch["set"].value_lengths().to_numpy(), _SHINGLES_PER_BATCH
            ):
                for is_secondary in (False, True):
                    signatures, rows, min_overlaps = compute_segment_signatures(
                        _sets_from_arrow(batch["set"][row_slice]),
                        self.threshold,
                        is_secondary,
                    )
                    ids = batch["id"][row_slice].take(rows)
                    yield pa.record_batch(
                        {
                            "id": ids,
                            "need": min_overlaps[rows],
                            "signature": signatures.view(np.int64),
                        }
                    )

    def compare(
        self, tile: pa.Table, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> pa.Table:
        links = find_spanning_links(
            _sets_from_arrow(tile["set"]),
            tile["group"].to_numpy(),
            left_mask,
            right_mask,
            self.threshold,
        )
        id_pairs = tile["id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"id": id_pairs[:, 0], "other": id_pairs[:, 1]})

    def _shingled(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, ShingleSets]]:
        for batch in split_record_batches(batches):
            yield batch["id"], build_shingle_sets(batch["text"], self.shingle_words)


def _bucket_signatures(
    signatures: np.ndarray,
    doc_ids: np.ndarray,
    secondary_mask: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pack signatures and document ids into one row per hash bucket.

    To avoid skew from frequent segments, occurrences after the second in a batch are bucketed by document id instead.
    """
    keys, buckets = (
        signatures.astype(np.uint32) >> 1,
        (signatures >> np.uint64(32)).astype(np.int64) % n_buckets,
    )
    signature_order = np.argsort(signatures)
    sorted_signatures = signatures[signature_order]
    overflow_indices = signature_order[2:][
        sorted_signatures[2:] == sorted_signatures[:-2]
    ]
    keys[overflow_indices], buckets[overflow_indices] = _SHARED, splitmix64(
        doc_ids[overflow_indices]
    ) % np.uint64(n_buckets)
    bucket_order = np.argsort(
        buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    buckets, keys, doc_ids = (
        buckets[bucket_order],
        (2 * keys + secondary_mask)[bucket_order],
        doc_ids[bucket_order],
    )
    starts = find_run_starts(buckets)
    spans = [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(buckets)])
    ]
    codec = pa.Codec("zstd")
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "keys": pa.array([keys[span].tobytes() for span in spans], pa.binary()),
            "ids": pa.array(
                [
                    codec.compress(np.diff(doc_ids[span], prepend=0), True)
                    for span in spans
                ],
                pa.binary(),
            ),
        }
    )


def _sets_from_arrow(list_array: pa.ListArray | pa.ChunkedArray) -> ShingleSets:
    hashes, sizes = from_list_array(list_array)
    return ShingleSets(hashes.view(np.uint64), sizes)
