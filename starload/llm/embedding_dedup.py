"""Find near-duplicate embeddings by filtering candidates on binary codes and verifying them exactly.

Exact duplicates are collapsed first. Each distinct vector is stored with a one-bit quantized code and a correction
factor. Random hyperplanes partition each label into cells of similar size, and a vector close to some hyperplanes
also probes the cells on their other side (multi-probe LSH). Within a cell, or a tile of an oversized cell, the codes
give an estimate and a confidence bound for each cosine similarity, and only pairs whose bound reaches the threshold
are recomputed exactly. Each tile returns link counts and a spanning forest rather than the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm import binary_codes
from starload.llm.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from starload.llm.tasks import prepare_session
from starload.llm.tiles import compare_tiles, with_tiles
from starload.operators.components import with_connected_component
from starload.operators.joins import lookup
from starload.scratch import materialize

_CODE_SCHEMA = (
    "code binary, factor double, home bigint, gaps array<int>, cells array<bigint>"
)
_MATCH_SCHEMA = "digest string, id bigint, n bigint, root bigint"
# Squared hyperplane distances are quantized to multiples of this, so their sums are identical across tasks.
_GAP_UNIT = 2.0**-30
_STRIP_ROWS = 256
# Tolerance for float32 rounding error in the estimates.
_ROUNDING_TOLERANCE = 1e-4


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    confidence: float = 6.0,
    cell_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has that minimum id).
    There are no false positives. A link is missed only if its estimate is off by more than ``confidence`` standard
    errors, or if both vectors are far from the hyperplanes separating them. The false negative rate is below 1 in
    10,000 for pairs at the threshold, and lower above it.

    Rows with a null id or label are never linked, nor are vectors that are null, empty, all zero, or contain null or
    non-finite values. Vectors of different dimensions are not compared. Duplicate rows are linked to each other and
    share a component, since they have the same id. Other columns are ignored. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    prepare_session(embeddings.sparkSession)
    search = _SimilaritySearch(threshold, confidence, seed)
    vectors_df = _with_digests(embeddings)
    encoded_df = materialize(_encode_distinct_vectors(vectors_df, search, cell_rows))
    probes_df = encoded_df.withColumn("cell", F.explode("cells")).withColumn(
        "inner", F.col("cell") == F.col("home")
    )
    tiles_df = with_tiles(
        probes_df.drop("cells"), ["space", "cell"], F.lit(1), cell_rows
    )
    matches_df = materialize(
        compare_tiles(tiles_df, ["space", "cell"], search.compare, _MATCH_SCHEMA)
    )

    duplicate_counts_df = encoded_df.select(
        "digest", "id", (F.col("copies") - 1).alias("n")
    )
    link_totals = duplicate_counts_df.unionByName(matches_df.drop("root")).groupBy(
        "digest"
    )
    link_totals = link_totals.agg(F.min("id").alias("id"), F.sum("n").alias("n"))
    nodes_df = lookup(vectors_df.select("vec_id", "digest"), link_totals, ["digest"])
    nodes_df = materialize(
        nodes_df.select("vec_id", "id", F.coalesce("n", F.lit(0)).alias("n_links"))
    )
    links_df = matches_df.select("id", "root").union(nodes_df.select("vec_id", "id"))
    components_df = with_connected_component(
        nodes_df.drop("id"), "vec_id", links_df, "component_id"
    )
    return components_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` (dimension and label) and a ``digest``, which is null for invalid rows."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    blocking_key = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), blocking_key, vector)) for seed in (0, 1))
    )
    return embeddings.select(
        F.col("vec_id").cast("bigint"),
        blocking_key.alias("space"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )


def _encode_distinct_vectors(
    vectors_df: DataFrame, search: _SimilaritySearch, cell_rows: int
) -> DataFrame:
    """Return one row per distinct vector, with its binary code and the cells to probe."""
    first_aggs = (F.first(name).alias(name) for name in ("space", "vector"))
    by_digest = vectors_df.filter(F.isnotnull("digest")).groupBy("digest")
    distinct_df = materialize(
        by_digest.agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), *first_aggs
        )
    )
    n_planes = F.greatest(F.ceil(F.log2(F.count("*") / cell_rows)), F.lit(0))
    with_planes_df = lookup(
        distinct_df,
        distinct_df.groupBy("space").agg(n_planes.alias("n_planes")),
        ["space"],
    )
    return with_planes_df.mapInArrow(
        search.encode, f"{with_planes_df.schema.toDDL()}, {_CODE_SCHEMA}"
    ).drop("n_planes")


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: float
    confidence: float
    seed: int

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [batch["vector"].value_lengths(), batch["n_planes"]]
            )
            for shape in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == shape).all(axis=1))
                unit_vectors = binary_codes.l2_normalize(
                    _to_matrix(sub_batch["vector"])
                )
                codes, factors = binary_codes.encode(
                    binary_codes.rotate(unit_vectors, self.seed)
                )
                new_columns = {
                    "code": to_binary_array(
                        codes, np.arange(len(codes) + 1) * codes.shape[1]
                    ),
                    "factor": factors,
                }
                new_columns |= self._cells(unit_vectors, shape[1])
                yield pa.record_batch(
                    dict(zip(sub_batch.schema.names, sub_batch.columns)) | new_columns
                )

    def _cells(
        self, unit_vectors: np.ndarray, n_planes: int
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute each vector's ``home`` cell, squared hyperplane distances (``gaps``) and ``cells`` to probe.

        For two vectors on opposite sides of a hyperplane, their distances to it sum to their separation along its
        normal, so the nearer one's squared distance is at most a quarter of the squared separation. The probe budget
        covers a separation of four standard deviations, and grows with the number of hyperplanes.
        """
        rotated = binary_codes.rotate(unit_vectors, self.seed + 1)
        probe_budget = (
            (4 + n_planes / 8) * (2 - 2 * self.threshold) / rotated.shape[1] / _GAP_UNIT
        )
        sq_distances = (rotated[:, :n_planes] ** 2 / _GAP_UNIT).astype(np.int32)
        home_cells = (rotated[:, :n_planes] > 0) @ (1 << np.arange(n_planes))
        rows = np.arange(len(unit_vectors))
        cells = home_cells
        costs = np.zeros(len(unit_vectors), np.int64)
        for plane in range(n_planes):
            new_costs = costs + sq_distances[rows, plane]
            within_budget = new_costs <= probe_budget
            rows = np.append(rows, rows[within_budget])
            costs = np.append(costs, new_costs[within_budget])
            cells = np.append(cells, cells[within_budget] ^ (1 << plane))
        return {
            "home": home_cells,
            "gaps": to_list_array(
                sq_distances.ravel(), np.full(len(unit_vectors), n_planes)
            ),
            "cells": to_list_array(
                cells[np.argsort(rows, kind="stable")], np.bincount(rows)
            ),
        }

    def compare(
        self, tile: pa.Table, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> pa.Table:
        """Return the linked row count ``n`` and spanning tree ``root`` of each vector that has links in the tile."""
        row_counts = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left_rows, right_rows, adjacency in self._links(
            tile, np.flatnonzero(left_mask), np.flatnonzero(right_mask)
        ):
            n_links[left_rows] += adjacency @ row_counts[right_rows]
            n_links[right_rows] += row_counts[left_rows] @ adjacency
            left_pos, right_pos = np.nonzero(adjacency)
            roots = _union_roots(roots, left_rows[left_pos], right_rows[right_pos])
        columns = {
            "digest": tile["digest"],
            "id": tile["id"],
            "n": n_links,
            "root": tile["id"].take(roots),
        }
        return pa.table(columns).filter(n_links > 0)

    def _links(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the tile's adjacency matrix in chunks, as (left row indices, right row indices, submatrix)."""
        unit_vectors = binary_codes.l2_normalize(_to_matrix(tile["vector"]))
        queries = binary_codes.rotate(unit_vectors[right], self.seed).astype(np.float32)
        codes = from_binary_array(tile["code"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        factors = tile["factor"].to_numpy()
        margins = (
            self.confidence
            * binary_codes.standard_errors(factors, queries.shape[1], self.threshold)
            + _ROUNDING_TOLERANCE
        )
        for start in range(0, len(left), _STRIP_ROWS):
            left_rows = left[start : start + _STRIP_ROWS]
            estimates = (
                binary_codes.cosine_estimators(codes[left_rows], factors[left_rows])
                @ queries.T
            )
            is_candidate = (
                estimates >= (self.threshold - margins[left_rows])[:, None]
            ) & (left_rows[:, None] != right)
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left_rows = left_rows[left_mask]
            right_rows = right[right_mask]
            is_candidate = is_candidate[
                np.ix_(left_mask, right_mask)
            ] & _canonical_pair_mask(tile, left_rows, right_rows)
            yield left_rows, right_rows, is_candidate & (
                unit_vectors[left_rows] @ unit_vectors[right_rows].T >= self.threshold
            )


def _canonical_pair_mask(
    tile: pa.Table, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return a mask that deduplicates pairs, so each is counted once.

    A cross-cell pair counts where the vector with the lower probe cost is the one probing. A pair within one block
    counts in ascending row order.
    """
    home_cells = tile["home"].to_numpy()
    blocks = tile["block"].to_numpy()
    sq_distances = _to_matrix(tile["gaps"]).astype(np.float64)
    cell = tile["cell"][0].as_py()
    crossed_planes = (
        (home_cells[right_rows, None] ^ cell) >> np.arange(sq_distances.shape[1]) & 1
    ).astype(np.float64)
    cost_diff = sq_distances[left_rows] @ crossed_planes.T - (
        sq_distances[right_rows] * crossed_planes
    ).sum(axis=1)
    cross_cell_mask = (cost_diff > 0) | (cost_diff == 0) & (
        home_cells[right_rows] < cell
    )
    same_cell_mask = (blocks[left_rows, None] != blocks[right_rows]) | (
        left_rows[:, None] < right_rows
    )
    return np.where(home_cells[right_rows] == cell, same_cell_mask, cross_cell_mask)


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the trees of a path-compressed union-find forest along the given links, rooting each at its minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_matrix(list_array: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    values, lengths = from_list_array(list_array)
    return values.reshape(len(lengths), lengths[0])
