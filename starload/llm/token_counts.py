"""Exact token counts from a finite-state transducer, without materializing the tokens.

Texts are split into fixed-length chunks regardless of word boundaries, and all chunks in a batch run through the
transducer in lockstep. Each chunk yields a state map from an entry state to the exit state and the number of
tokens emitted. Maps compose associatively, so a parallel prefix scan combines a text's chunks in a logarithmic
number of steps. No shuffle is required.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import lengths_to_offsets
from starload.llm.tasks import map_texts
from starload.llm.transducer import START_STATE, Transducer, check_supported
from starload.llm.vocabularies import read_tokenizer_definition

_WARMUP_LENGTH = 16
_MAX_TRANSITIONS = 1_900_000


def count_tokens(
    documents: DataFrame, tokenizer_path: str, chunk_chars: int = 256
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, matching the ``tokenizers`` library's counts.

    BOS and EOS tokens are not added, and a special token within a text counts as one. Both counts are 0 for a null
    or empty text. Rows are counted independently regardless of length, so duplicates are preserved and empty input
    gives empty output. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; other columns pass through.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    check_supported(definition)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    n_tokens = map_texts(
        spark,
        "text",
        lambda: partial(
            _count, _get_transducer(broadcast_definition.value), chunk_chars
        ),
        "bigint",
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> Transducer:
    """Return a transducer cached per worker process, so that later tasks reuse its compiled transitions."""
    return Transducer(definition)


def _count(
    machine: Transducer, chunk_chars: int, texts: pa.StringArray
) -> pa.Int64Array:
    if machine.n_transitions > _MAX_TRANSITIONS:
        machine.forget()
    inputs = [machine.input_for(text) for text in texts.to_pylist()]
    # Pad every text with at least one space to terminate its last word.
    n_chunks = np.array([len(text) // chunk_chars + 1 for text in inputs])
    padded = "".join(text.ljust(n * chunk_chars) for text, n in zip(inputs, n_chunks))
    chunks = np.frombuffer(padded.encode("utf-32-le"), "<i4").reshape(-1, chunk_chars)
    first_chunk_ids = lengths_to_offsets(n_chunks)[:-1]
    return pa.array(
        _scan(*_compute_state_maps(machine, chunks, first_chunk_ids))[first_chunk_ids]
    )


def _compute_state_maps(
    machine: Transducer, chunks: np.ndarray, first_chunk_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks' state maps as a token count and a successor index (or -1) per entry.

    An entry is a (chunk, entry state) pair. Entry ``i`` is chunk ``i`` with a state predicted from the preceding
    characters. Entries are added until every exit state of a chunk has a matching entry in the next chunk.
    """
    n_chunks = len(chunks)
    is_continuation = np.ones(n_chunks + 1, bool)
    is_continuation[np.append(first_chunk_ids, n_chunks)] = False
    predicted_states, _ = machine.run(
        np.full(n_chunks, START_STATE), chunks[:, -_WARMUP_LENGTH:]
    )
    pending = np.where(
        is_continuation[:-1], np.roll(predicted_states, 1), START_STATE
    ) * n_chunks + np.arange(n_chunks)
    entries = pd.Index(pending)
    counts = []
    successors = []
    while len(pending):
        states, chunk_ids = np.divmod(pending, n_chunks)
        states, emitted = machine.run(states, chunks[chunk_ids])
        next_entries = np.where(
            is_continuation[chunk_ids + 1], states * n_chunks + chunk_ids + 1, -1
        )
        counts.append(emitted)
        successors.append(next_entries)
        pending = np.unique(
            next_entries[(next_entries >= 0) & (entries.get_indexer(next_entries) < 0)]
        )
        entries = entries.append(pd.Index(pending))
    return np.concatenate(counts), entries.get_indexer(np.concatenate(successors))


def _scan(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Sum token counts from each entry to the end of its text. Pointer jumping doubles the span at every step."""
    while (active := np.flatnonzero(successors >= 0)).size:
        next_entries = successors[active]
        counts[active] += counts[next_entries]
        successors[active] = successors[next_entries]
    return counts
