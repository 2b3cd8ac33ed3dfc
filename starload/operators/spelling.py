"""Exact similarity join for strings within an edit distance of 2.

A cross join doesn't scale, so strings are compared within buckets, initially one per block and
length. Oversized buckets are split using the pigeonhole principle: if a string is divided into
four segments, two edits leave at least two of them unchanged. Each combination of unchanged
segments defines a new bucket, in which only the other half of the string can still differ. If
that bucket is also oversized, the remaining half is split again. There are no false negatives,
and distances are those of the full strings. The segmentation follows Li, Deng, Wang and Feng,
"Pass-Join" (VLDB 2011).

An *index entry* assigns a ``text`` to a ``bucket``, on either the probe side (``seeking``) or the
reference side. ``open`` is the part of the string not fixed by the bucket key, and ``width`` is
the length of that part in the bucket's reference strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup, pin_and_weigh, tiled_join
from starload.operators.rows import union_by_name, with_columns_no_pushdown
from starload.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
_NUM_SEGMENTS = 4
_COMPARISONS_PER_BUCKET = 4096
_LONG_TEXT_THRESHOLD = 200

# Builds candidate pairs from the entries of buckets that can't be split further, given the join keys.
_PairingStrategy = Callable[[DataFrame, list[str]], DataFrame]


def find_fuzzy_matches(
    texts: DataFrame, reference_df: DataFrame, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Match each ``text`` to the ``text`` values of ``reference_df`` within two edits in the same block.

    Returns one row per pair, with the blocking keys, ``text``, ``match`` and ``edit_distance``.
    """
    return _verify_candidates(
        _find_candidate_pairs(
            texts,
            reference_df,
            blocking_keys,
            range(-MAX_EDITS, MAX_EDITS + 1),
            _all_pairs,
        ),
        blocking_keys,
    )


def find_fuzzy_pairs(texts: DataFrame, blocking_keys: Sequence[str] = ()) -> DataFrame:
    """Self-join version of ``find_fuzzy_matches`` for distinct strings. ``text`` is the longer or later-sorting one."""
    candidates = _find_candidate_pairs(
        texts, texts, blocking_keys, range(MAX_EDITS + 1), _all_pairs
    )
    return _verify_candidates(
        candidates.filter("length(text) > length(match) OR text > match"), blocking_keys
    )


def find_fuzzy_links(texts: DataFrame, blocking_keys: Sequence[str] = ()) -> DataFrame:
    """Return a subset of ``find_fuzzy_pairs`` with the same connected components.

    A dense cluster of matches produces only a few edges per string.
    """
    candidates = _find_candidate_pairs(
        texts, texts, blocking_keys, range(MAX_EDITS + 1), _representative_pairs
    )
    return _verify_candidates(
        candidates.filter("length(text) > length(match) OR text > match"), blocking_keys
    )


def _verify_candidates(
    candidates: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return the candidate pairs within ``MAX_EDITS``, with their edit distance.

    ``levenshtein`` is quadratic in string length, so the common prefix and suffix of long
    strings are stripped first. This never affects the distance.
    """
    min_length = F.least(F.length("text"), F.length("match"))
    pairs = _with_common_affix_lengths(
        candidates,
        ["text", "match"],
        ["text", "match"],
        F.when(min_length > _LONG_TEXT_THRESHOLD, min_length),
    )
    distance = F.levenshtein(_strip_affixes("text"), _strip_affixes("match"), MAX_EDITS)
    pairs = with_columns_no_pushdown(pairs, {"edit_distance": distance}).filter(
        "edit_distance >= 0"
    )
    return pairs.select(*blocking_keys, "text", "match", "edit_distance").distinct()


def _find_candidate_pairs(
    texts: DataFrame,
    reference_df: DataFrame,
    blocking_keys: Sequence[str],
    length_diffs: range,
    pairing_strategy: _PairingStrategy,
) -> DataFrame:
    """Return pairs that share a bucket and whose length difference (text minus match) is in ``length_diffs``."""
    entries = _build_index_entries(
        texts, blocking_keys, length_diffs, seeking=True
    ).union(_build_index_entries(reference_df, blocking_keys, range(1), seeking=False))
    return union_by_name(
        _pairs_by_depth(
            materialize(entries), [*blocking_keys, "bucket"], pairing_strategy
        )
    )


def _build_index_entries(
    texts: DataFrame, blocking_keys: Sequence[str], length_diffs: range, seeking: bool
) -> DataFrame:
    """Index each distinct string under every possible match length."""
    return (
        texts.select(*blocking_keys, "text")
        .distinct()
        .withColumn("gap", F.explode(F.lit(list(length_diffs))))
        .withColumn("width", F.length("text") - F.col("gap"))
        .filter(F.col("width") >= 0)
        .withColumns(
            {
                "seeking": F.lit(seeking),
                "open": F.col("text"),
                "bucket": F.xxhash64(*blocking_keys, "width"),
            }
        )
        .drop("gap")
    )


def _pairs_by_depth(
    entries: DataFrame, on: list[str], pairing_strategy: _PairingStrategy
) -> Iterator[DataFrame]:
    """Yield candidate pairs from small buckets, splitting oversized buckets until none remain."""
    while True:
        oversized_buckets, n_bytes = pin_and_weigh(_find_oversized_buckets(entries))
        probe_df, reference_df = _split_join_sides(
            (
                lookup(entries, oversized_buckets, ["bucket"], "left_anti", n_bytes)
                if n_bytes
                else entries
            ),
            on,
        )
        yield probe_df.join(reference_df, on)
        if not n_bytes:
            return
        entries = _trim_bucket_affixes(
            lookup(entries, oversized_buckets, ["bucket"], "left_semi", n_bytes)
        )
        # These strings differ in only a couple of characters, so the bucket is large because of true matches.
        is_final = F.col("width") <= MAX_EDITS
        entries, metrics = materialize_with_metrics(
            entries, n_final=F.count_if(is_final)
        )
        if metrics["n_final"]:
            yield pairing_strategy(entries.filter(is_final), on)
        entries = materialize(_split(entries.filter(~is_final)).hint("rebalance"))


def _all_pairs(entries: DataFrame, on: list[str]) -> DataFrame:
    return tiled_join(*_split_join_sides(entries, on), on)


def _representative_pairs(entries: DataFrame, on: list[str]) -> DataFrame:
    """Pair each probe string with a few representative reference strings, including a match if one exists.

    The reference strings in these buckets differ in at most two characters, so they all match each other, and one
    match connects a probe to all of them. A probe with up to two ``open`` characters matches any of them. One with
    three needs their first or last character in the right position, and one with four needs both, in order.
    """

    def build_signature(kind: str, *positions: int) -> Column:
        return F.concat(
            F.lit(kind), *(F.substring("open", position, 1) for position in positions)
        )

    reference_signatures = [
        build_signature("any"),
        build_signature("first", 1),
        build_signature("last", -1),
        build_signature("both", 1, 2),
    ]
    probe_signatures = [
        build_signature("any"),
        build_signature("first", 1),
        build_signature("first", 2),
        build_signature("last", 2),
        build_signature("last", 3),
    ]
    probe_signatures += [
        build_signature("both", *positions)
        for positions in combinations(range(1, 2 * MAX_EDITS + 1), 2)
    ]
    reference_df = entries.filter(~F.col("seeking")).select(
        *on, "text", F.explode(F.array(*reference_signatures)).alias("clue")
    )
    probe_df = entries.filter("seeking").select(
        *on, "text", F.explode(F.array(*probe_signatures)).alias("clue")
    )
    representatives = reference_df.groupBy(*on, "clue").agg(
        F.min("text").alias("match")
    )
    return lookup(probe_df, representatives, [*on, "clue"], "inner").drop("clue")


def _find_oversized_buckets(entries: DataFrame) -> DataFrame:
    comparisons = F.count_if("seeking").cast("double") * F.count_if(~F.col("seeking"))
    buckets = entries.groupBy("bucket").agg(comparisons.alias("comparisons"))
    return buckets.filter(F.col("comparisons") > _COMPARISONS_PER_BUCKET).select(
        "bucket"
    )


def _split_join_sides(
    entries: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    probe_df = entries.filter("seeking").select(*on, "text")
    return probe_df, entries.filter(~F.col("seeking")).select(
        *on, F.col("text").alias("match")
    )


def _trim_bucket_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``open``. Edit distances are unaffected.

    Long strings that differ in only one place, such as a serial number, would otherwise stay
    together in three buckets at every split.
    """
    # A prefix shared by the lexicographic min and max is shared by every string in the bucket.
    bucket_bounds = entries.groupBy("bucket").agg(
        F.min("open").alias("first"),
        F.max("open").alias("last"),
        F.reverse(F.min(F.reverse("open"))).alias("first_by_end"),
        F.reverse(F.max(F.reverse("open"))).alias("last_by_end"),
        F.min(F.length("open")).alias("shortest"),
    )
    affix_lengths = _with_common_affix_lengths(
        bucket_bounds,
        ["first", "last"],
        ["first_by_end", "last_by_end"],
        F.col("shortest"),
    )
    trimmed_columns = {
        "open": _strip_affixes("open"),
        "width": F.col("width") - F.col("head") - F.col("tail"),
    }
    trimmed = lookup(
        entries, affix_lengths.select("bucket", "head", "tail"), ["bucket"]
    ).withColumns(trimmed_columns)
    return trimmed.select(*entries.columns)


def _with_common_affix_lengths(
    rows: DataFrame,
    prefix_columns: Sequence[str],
    suffix_columns: Sequence[str],
    limit: Column,
) -> DataFrame:
    """Add ``head`` and ``tail``: the common prefix and suffix lengths of the respective column pairs.

    Their sum never exceeds ``limit``.
    """

    def has_common_prefix(length: Column) -> Column:
        return F.startswith(prefix_columns[0], F.left(prefix_columns[1], length))

    def has_common_suffix(length: Column) -> Column:
        return F.endswith(suffix_columns[0], F.right(suffix_columns[1], length))

    with_prefix_length = rows.withColumn(
        "head", _bisect_max_length(has_common_prefix, limit)
    )
    return with_prefix_length.withColumn(
        "tail", _bisect_max_length(has_common_suffix, limit - F.col("head"))
    )


def _bisect_max_length(predicate: Callable[[Column], Column], limit: Column) -> Column:
    """Binary search for the greatest length up to ``limit`` that satisfies ``predicate``.

    The predicate must be monotonic: if it holds for a length, it holds for all shorter ones.
    """

    def try_set_bit(length: Column, bit: Column) -> Column:
        candidate = length + F.pow(2, bit).cast("int")
        return F.when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            length
        )

    return F.when(
        limit > 0,
        F.aggregate(F.sequence(F.ceil(F.log2(limit)), F.lit(0)), F.lit(0), try_set_bit),
    ).otherwise(0)


def _strip_affixes(text: str) -> Column:
    return F.col(text).substr(
        F.col("head") + 1, F.length(text) - F.col("head") - F.col("tail")
    )


def _split(entries: DataFrame) -> DataFrame:
    """Re-bucket entries once per pair of segments, ``first`` and ``second``, that may contain the edits.

    Probe entries are also expanded for each ``shift``, the length change caused by the first edit.
    """
    split_structs = ", ".join(
        f"named_struct('first', {first}, 'second', {second}, 'shift', {shift})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for shift in (-1, 0, 1)
    )
    first, second, shift, width = (
        F.col(name) for name in ("first", "second", "shift", "width")
    )
    length_diff = F.length("open") - width
    shift_matters = F.col("seeking") & (second > first + 1)
    is_valid_shift = F.when(shift_matters, F.abs(length_diff - shift) <= 1).otherwise(
        shift == (length_diff / 2).cast("int")
    )

    def get_offset(segment: Column) -> Column:
        return (width * segment / _NUM_SEGMENTS).cast("int")

    def get_substring(start: Column, end: Column) -> Column:
        return F.col("open").substr(start + 1, end - start)

    bounds = [
        F.lit(0),
        get_offset(first),
        get_offset(first + 1) + shift,
        get_offset(second) + shift,
        get_offset(second + 1) + length_diff,
        width + length_diff,
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        get_substring(*span) for span in zip(bounds, bounds[1:])
    )
    return (
        entries.select("*", F.inline(F.expr(f"array({split_structs})")))
        .filter(is_valid_shift & (bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4]))
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", first, second, prefix, middle, suffix),
                "open": F.concat(first_segment, second_segment),
                "width": get_offset(first + 1)
                - get_offset(first)
                + get_offset(second + 1)
                - get_offset(second),
            }
        )
        .select(*entries.columns)
    )
