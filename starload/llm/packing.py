"""Pack documents into training sequences using first-fit-decreasing bin packing.

Documents are tokenized map-side and split into chunks no longer than a sequence. The chunks are hash-partitioned
into groups of a few thousand, and each group is packed independently, so the only shuffle is balanced and no
task holds more than one group at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
    to_binary_array,
)
from starload.llm.encoding import encoder_for
from starload.llm.tasks import prepare_session, split_record_batches, text_or_empty
from starload.llm.vocabularies import read_tokenizer_definition
from starload.session import get_shuffle_partitions

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_BYTES_PER_TOKEN = 3
_SEQUENCES_PER_GROUP = 1 << 24


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int = 2048,
    group_pieces: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and pack the ids into sequences of at most ``max_tokens``.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``ids`` as little-endian uint32, and its ``sequence_id`` and ``offset`` in that sequence. Only documents
    longer than a sequence are split. Sequence ids are unique but not consecutive.

    A null or empty text yields one chunk containing ``eos_id``. Every row is a document, even with a null or
    duplicate ``doc_id``, and duplicate rows are spread across groups like any others. Chunks of equal length are
    packed in hash order. Other columns are ignored, and empty input yields empty output.
    """
    if max_tokens < 1 or group_pieces < 1:
        raise ValueError("max_tokens and group_pieces must be positive")
    spark = documents.sparkSession
    prepare_session(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    estimated_chunks = (
        F.floor(
            F.coalesce(F.octet_length("text"), F.lit(0))
            / (_BYTES_PER_TOKEN * max_tokens)
        )
        + 1
    )
    n_groups = (
        documents.agg(F.sum(estimated_chunks)).first()[0] or 0
    ) // group_pieces + 1

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_counts = Counter()
        for batch in split_record_batches(batches):
            ids, offsets = encoder_for(broadcast_tokenizer.value).encode(batch["text"])
            hashes = _salt_duplicates(batch["lot"].to_numpy(), hash_counts)
            yield _pieces(
                batch["doc_id"],
                hashes,
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("lot", "ascending")])
        bins, offsets = first_fit(group["length"].to_pylist(), max_tokens)
        sequence_ids = (
            np.array(bins, np.int64) + group["group"][0].as_py() * _SEQUENCES_PER_GROUP
        )
        packed = group.drop_columns(["lot", "group"]).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    return (
        texts.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .mapInArrow(tokenize_and_chunk, f"{_PIECE_SCHEMA}, lot bigint")
        .withColumn("group", F.pmod("lot", F.lit(n_groups)))
        .repartition(get_shuffle_partitions(spark), "group")
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, concatenated binary ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in, and return the bin indices and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum remaining capacity in its
    subtree, so finding and updating a bin takes O(log n) time.
    """
    n_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def _salt_duplicates(hashes: np.ndarray, hash_counts: Counter) -> np.ndarray:
    """Salt duplicate rows so each gets its own hash. A retried task yields the same hashes regardless of row order."""
    prior_counts = np.zeros(len(hashes), np.int64)
    for i, row_hash in enumerate(hashes.tolist()):
        prior_counts[i] = hash_counts[row_hash]
        hash_counts[row_hash] += 1
    salts = splitmix64(prior_counts + (TaskContext.get().partitionId() << 32)).view(
        np.int64
    )
    return np.where(prior_counts > 0, hashes ^ salts, hashes)


def _pieces(
    doc_ids: pa.Array,
    hashes: np.ndarray,
    ids: np.ndarray,
    doc_lengths: np.ndarray,
    max_tokens: int,
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // max_tokens)
    doc_indices = lengths_to_parent_indices(n_chunks)
    starts = concat_ranges(np.zeros_like(doc_lengths), n_chunks) * max_tokens
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
    byte_offsets = np.append(0, np.cumsum(lengths)) * _TOKEN_ID_DTYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(
                ids.astype(_TOKEN_ID_DTYPE, copy=False), byte_offsets
            ),
            "lot": splitmix64(hashes[doc_indices] + starts).view(np.int64),
        }
    )
