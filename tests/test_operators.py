"""Tests comparing the generic operators with plain Python implementations on synthetic skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from starload.operators import joins, spelling
from starload.operators.components import with_connected_component
from starload.operators.dedup import keep_first
from starload.operators.dimensions import build_dimension, lookup_surrogate_keys
from starload.operators.joins import lookup, find_missing_members, tiled_join
from starload.operators.ordering import (
    lower_median,
    number_rows,
    running_totals,
    with_previous_row,
)
from starload.operators.rows import create_small_dataframe, union_by_name
from starload.operators.similarity import find_similar_sets
from starload.operators.spelling import (
    find_fuzzy_links,
    find_fuzzy_matches,
    find_fuzzy_pairs,
)
from tests.comparing import sort_rows, collect_sorted

COLUMNS = "key string, place bigint, value bigint"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = Random(3)
    keys = ["hot"] * 20 + [f"k{i}" for i in range(20)]
    return [
        (rng.choice(keys), position, rng.randint(0, 300))
        for position in rng.sample(range(-500, 5000), 2000)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    return groups


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        current = [row]
        for column, target_char in enumerate(target, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (source_char != target_char),
                )
            )
        previous = current
    return previous[-1]


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def test_union_fills_missing_columns_with_null(spark):
    dfs = [
        create_small_dataframe(spark, [("a", "b")] * 2, "x string, y string"),
        create_small_dataframe(spark, [("c",)], "y string"),
    ]
    assert collect_sorted(union_by_name(dfs)) == [(None, "c"), ("a", "b"), ("a", "b")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_keep_first_is_independent_of_partitioning(spark, skewed, partitions):
    df = create_small_dataframe(
        spark, [*skewed, (None, 2, 0), (None, 1, 5)], COLUMNS
    ).repartition(partitions)
    expected = [(*group[0], len(group)) for group in group_by_key(skewed).values()]
    assert collect_sorted(keep_first(df, ["key"], ["place"], n=F.count("*"))) == [
        (None, 1, 5, 2),
        *expected,
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, skewed, as_if_large):
    numbered_df = number_rows(
        create_small_dataframe(spark, skewed, COLUMNS),
        ["key", "place"],
        "number",
        start=2**40,
    )
    assert collect_sorted(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted(skewed), 2**40)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_running_totals_are_exact_beyond_bigint_range(spark, skewed, as_if_large):
    weight = F.col("value") * 10**16
    running_df, totals = running_totals(
        create_small_dataframe(spark, skewed, COLUMNS),
        [F.col("place").desc()],
        total=weight,
    )
    descending_rows = sorted(skewed, key=lambda row: -row[1])
    sums = list(accumulate(row[2] * 10**16 for row in descending_rows))
    assert collect_sorted(running_df) == sorted(
        (*row, total) for row, total in zip(descending_rows, sums)
    )
    assert totals == {"total": sums[-1]}


@pytest.mark.parametrize("n_rows", [3, 2000])
def test_with_previous_row_crosses_partitions_but_not_groups(
    spark, skewed, as_if_large, n_rows
):
    lagged_df = with_previous_row(
        create_small_dataframe(spark, skewed[:n_rows], COLUMNS),
        ["key"],
        ["place"],
        "before",
    )
    groups = group_by_key(skewed[:n_rows]).values()
    expected = [
        (*row, previous and previous[1])
        for group in groups
        for row, previous in zip(group, [None, *group])
    ]
    assert (
        collect_sorted(lagged_df, "key", "place", "value", "before.place") == expected
    )


def test_lower_median(spark, skewed, as_if_large):
    rows = [*skewed, ("one", 0, 4), ("two", 0, 9), ("two", 1, 2)]
    expected = [
        (key, len(group), median_low(row[2] for row in group))
        for key, group in group_by_key(rows).items()
    ]
    assert (
        collect_sorted(
            lower_median(create_small_dataframe(spark, rows, COLUMNS), ["key"], "value")
        )
        == expected
    )


def test_ordering_operators_handle_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], COLUMNS)
    assert number_rows(empty_df, ["place"], "number").count() == 0
    assert running_totals(empty_df, ["place"], total=F.col("value"))[1] == {"total": 0}
    assert with_previous_row(empty_df, ["key"], ["place"], "before").count() == 0
    assert lower_median(empty_df, ["key"], "value").count() == 0


def test_surrogate_keys_are_assigned_in_first_seen_order(spark):
    df = create_small_dataframe(
        spark, [("b", 5, 0), ("z", 1, 0), ("a", 9, 0), ("b", 2, 0)], COLUMNS
    )
    assert collect_sorted(build_dimension(df, ["key"], "id", ["place"])) == [
        (1, "z"),
        (2, "b"),
        (3, "a"),
    ]


def test_duplicate_dimension_members_do_not_cause_join_fanout(spark):
    df = create_small_dataframe(spark, [("a",), ("A",), (None,)], "key string")
    dimension_df = create_small_dataframe(
        spark, [(7, "a"), (3, "a"), (3, "a"), (1, None)], "id bigint, key string"
    )
    assert collect_sorted(lookup_surrogate_keys(df, dimension_df, ["key"], "id")) == [
        (None, None),
        ("A", None),
        ("a", 3),
    ]
    assert collect_sorted(find_missing_members(df, dimension_df, ["key"])) == [
        (None,),
        ("A",),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    df = create_small_dataframe(spark, skewed + [(None, 0, 0)] * 50, COLUMNS)
    labels_df = create_small_dataframe(
        spark,
        [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)],
        "key string, label int",
    )
    assert collect_sorted(lookup(df, labels_df, ["key"], how)) == collect_sorted(
        df.join(labels_df, "key", how)
    )


def test_lookup_distributes_identical_hot_key_rows_across_partitions(
    spark, as_if_large
):
    df = spark.range(6400, numPartitions=64).select(
        F.least("id", F.lit(100)).alias("key")
    )
    labels_df = spark.range(200).select(
        F.col("id").cast("int").alias("key"), F.lit("x").alias("label")
    )
    joined_df = lookup(df, labels_df, ["key"], "inner")
    assert joined_df.count() == 6400
    assert largest_partition_share(joined_df) < 0.35


def test_salt_count_is_proportional_to_key_share_of_partition(spark, configure):
    configure({"spark.sql.shuffle.partitions": "5000"})
    id_col = F.col("id")
    df = spark.range(100_000).select(
        F.when(id_col < 25_000, -1).when(id_col < 25_052, -2).otherwise(id_col)
    )
    assert collect_sorted(joins._find_hot_keys(df.toDF("key"), F.col("key"))) == [
        (-2, 11),
        (-1, 5000),
    ]


def test_lookup_broadcasts_only_within_size_limit(spark, configure, capsys):
    configure(
        {
            joins.MAX_BROADCAST_BYTES_KEY: "5000",
            "spark.sql.autoBroadcastJoinThreshold": "1",
        }
    )
    for text_length, expect_broadcast in ((10, True), (1000, False)):
        lookup(
            spark.range(100),
            spark.range(10).withColumn("text", F.lit("x" * text_length)),
            ["id"],
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast


def test_tiled_join_matches_plain_join_and_limits_skew(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(joins, "_TILE_ROWS", 10)
    left_df = create_small_dataframe(
        spark,
        [(min(n, 5), n) for n in range(100)] + [(8, n) for n in range(40)],
        "key int, x int",
    )
    right_df = create_small_dataframe(
        spark, [(min(n, 5), n) for n in range(2, 80)], "key int, y int"
    )
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


@pytest.mark.parametrize(
    "shape", ["chain", "shuffled chain", "hub", "sparse", "no links"]
)
def test_connected_components(spark, shape):
    rng = Random(5)
    shuffled = rng.sample(range(200), 200)
    edges = {
        "chain": [(n, n + 1) for n in range(150)],
        "shuffled chain": list(zip(shuffled, shuffled[1:120])),
        "hub": [(199, n) for n in range(50, 200)] * 2,
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(110)],
        "no links": [],
    }[shape]
    labels = list(range(200))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    components_df = with_connected_component(
        spark.range(200),
        "id",
        create_small_dataframe(spark, edges, "a bigint, b bigint"),
        "component",
    )
    assert collect_sorted(components_df) == list(enumerate(labels))


@pytest.fixture(scope="module")
def misspellings() -> list[str]:
    rng = Random(11)
    texts = {
        "".join(letters)
        for length in range(4)
        for letters in product("ab\U0001f600", repeat=length)
    }
    for text in [
        "abcde",
        "aaaaaaa",
        "lemon floor wax 5l",
        "lemon floor wax 500ml",
    ] * 40:
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "é"])
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


@pytest.mark.parametrize(
    "bucket_size", [1, 10**9], ids=["all buckets split", "no bucket split"]
)
def test_fuzzy_pairs_equal_brute_force(spark, monkeypatch, misspellings, bucket_size):
    monkeypatch.setattr(spelling, "_COMPARISONS_PER_BUCKET", bucket_size)
    texts_df = create_small_dataframe(
        spark,
        [(1, text) for text in misspellings * 2] + [(2, "abcde")],
        "block int, text string",
    )
    actual = [
        (*sorted((row.text, row.match)), row.edit_distance)
        for row in find_fuzzy_pairs(texts_df, ["block"]).collect()
    ]
    distances = [
        (*pair, edit_distance(*pair)) for pair in combinations(misspellings, 2)
    ]
    assert sorted(actual) == [pair for pair in distances if pair[2] <= 2]


def test_fuzzy_matches_equal_brute_force(spark, monkeypatch, misspellings):
    monkeypatch.setattr(spelling, "_COMPARISONS_PER_BUCKET", 1)
    sides = misspellings[::2], misspellings[::3]
    dfs = (
        create_small_dataframe(spark, [(text,) for text in side], "text string")
        for side in sides
    )
    distances = [(*pair, edit_distance(*pair)) for pair in product(*sides)]
    assert collect_sorted(find_fuzzy_matches(*dfs)) == [
        pair for pair in distances if pair[2] <= 2
    ]


@pytest.mark.parametrize(
    "bucket_size", [1, 4096], ids=["all buckets split", "crowds split"]
)
def test_fuzzy_links_preserve_connected_components_with_few_edges(
    spark, monkeypatch, misspellings, bucket_size
):
    monkeypatch.setattr(spelling, "_COMPARISONS_PER_BUCKET", bucket_size)
    rng = Random(5)
    letters = [chr(0x4E00 + i) for i in range(40)]
    blocks = [misspellings, ["".join(pair) for pair in product(letters[:22], repeat=2)]]
    blocks += [
        {"".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(30)}
        for _ in range(30)
    ]
    texts = [
        (block_id, text) for block_id, block in enumerate(blocks) for text in block
    ]
    edges = collect_sorted(
        find_fuzzy_links(
            create_small_dataframe(spark, texts, "block int, text string"), ["block"]
        )
    )

    def find_components(block, pairs) -> set[frozenset]:
        component_by_text = {text: frozenset([text]) for text in block}
        for src, dst in pairs:
            if dst not in component_by_text[src]:
                component_by_text |= dict.fromkeys(
                    merged := component_by_text[src] | component_by_text[dst], merged
                )
        return set(component_by_text.values())

    for block_id, block in enumerate(blocks):
        matching_pairs = [
            pair for pair in combinations(block, 2) if edit_distance(*pair) <= 2
        ]
        assert find_components(
            block, [edge[1:3] for edge in edges if edge[0] == block_id]
        ) == find_components(block, matching_pairs)
    assert sum(edge[0] == 1 for edge in edges) < 6 * len(blocks[1])


def test_fuzzy_pairs_compare_long_texts_in_full(spark):
    prefix = "note " * 2000
    texts_df = create_small_dataframe(
        spark, [(prefix + suffix,) for suffix in ("abc", "abd", "xyz")], "text string"
    )
    assert collect_sorted(find_fuzzy_pairs(texts_df)) == [
        (prefix + "abd", prefix + "abc", 1)
    ]


def test_long_texts_with_common_prefix_and_suffix_are_split_once(spark, monkeypatch):
    original_split, split_calls = spelling._split, []
    monkeypatch.setattr(
        spelling,
        "_split",
        lambda entries: split_calls.append(entries) or original_split(entries),
    )
    codes = [str(number) for number in Random(4).sample(range(100_000), 300)]
    prefix, suffix = "note " * 2000 + "#", ", end"
    pairs_df = find_fuzzy_pairs(
        create_small_dataframe(
            spark, [(prefix + code + suffix,) for code in codes], "text string"
        )
    )
    actual = [
        (*sorted(text[len(prefix) : -len(suffix)] for text in row[:2]), row[2])
        for row in pairs_df.collect()
    ]
    distances = [
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(codes), 2)
    ]
    assert sorted(actual) == [pair for pair in distances if pair[2] <= 2]
    assert len(split_calls) == 1


def test_similar_sets_have_exact_jaccard_scores_and_include_identical_sets(
    spark, as_if_large
):
    rng = Random(2)
    item_pools = [rng.sample(range(1, 500), 30) for _ in range(6)]
    sets = [
        {0, *rng.sample(rng.choice(item_pools), rng.randint(20, 30))} for _ in range(50)
    ]
    sets += [sets[0]] * 25 + [{0}, {0}, set(range(500))]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    actual = collect_sorted(
        find_similar_sets(
            create_small_dataframe(
                spark, rows + rows[::3], "set_id bigint, item bigint"
            )
        )
    )
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    assert actual == sort_rows(set(actual))
    assert (
        {pair for pair in pairs if pair[3] >= 0.6}
        <= set(actual)
        <= {pair for pair in pairs if pair[3] >= 0.5}
    )
