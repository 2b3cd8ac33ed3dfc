"""Mixing sources to target weights, with built-in functions only.

A hash gives every document a random key. Each source is sorted by key in ranges of similar size, and the totals
of the ranges turn sums within them into prefix sums over the source, so a source of any size is spread over the
cluster. The source is then taken in that order, epoch after epoch, and cut at exactly its budget. Only ids,
keys and sizes are shuffled, and only the table of one row per source passes through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.columns import hash_to_unit_interval
from starload.llm.words import ASCII_WHITESPACE, word_array
from starload.operators.joins import lookup, pin_and_weigh
from starload.scratch import materialize_with_metrics
from starload.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixRecipe:
    """What to take from each source.

    ``weights`` has a ``source`` and its ``weight``; a source without a positive weight gives nothing. The sources
    share ``total_share`` times the size of all documents. None gives more than ``max_epochs`` times its own size,
    and what it can't give is shared among the others by weight.
    """

    weights: DataFrame
    total_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Weights that repeat ``pattern`` over the sources in order of their code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(pattern))[place % len(pattern)])
    )


def plan_mix(
    documents: DataFrame, recipe: MixRecipe, size: Column | None = None
) -> DataFrame:
    """How much the mix takes of each document. ``size`` is a whole number, by default the words of ``text``.

    Returns per row ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, the document's
    ``position`` within an epoch, and ``taken`` with repeats counted. A source gives its target, rounded, exactly.

    Null is a source like any other, and a null text or size counts as 0. Repeated rows and rows with a null
    ``doc_id`` are documents of their own; identical rows tie and are interchangeable. Reruns agree however the
    rows are split. Other columns are ignored, and no rows give no rows.
    """
    planned = _with_budget_and_position(
        documents, recipe, _word_count(F.col("text")) if size is None else size
    )
    taken = F.col("epochs") * F.col("size") + _clamp_to_size(
        F.col("rest") - F.col("position"), F.col("size")
    )
    return planned.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "position",
        taken.alias("taken"),
    )


def mix_documents(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """The mix that `plan_mix` describes: each row once for every epoch that takes it.

    The row at which a source's budget ends has its ``text`` cut after the last word taken. Rows without words
    are left out. All columns pass through, whatever their names.
    """
    starts_in_time = F.col("position") < F.col("rest")
    last_started = F.max(
        F.when(
            starts_in_time,
            F.struct("key", (F.col("rest") - F.col("position")).alias("left")),
        )
    )
    planned = _with_budget_and_position(documents, recipe, _word_count(F.col("text")))
    cuts = planned.groupBy("origin").agg(
        F.max("epochs").alias("epochs"), last_started.alias("cut")
    )
    with_words = documents.filter(F.col("text").rlike(f"[^{ASCII_WHITESPACE}]"))
    rows = lookup(
        with_words.select(*_keys(recipe), F.struct("*").alias("row")), cuts, ["origin"]
    )

    n_whole = F.col("epochs") + F.when(F.col("key") < F.col("cut.key"), 1).otherwise(0)
    whole = rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_whole.cast("int")))
    ).select("row")
    text = F.col("row.text")
    earlier_copies = (
        F.row_number().over(Window.partitionBy("origin").orderBy("key")) - 1
    )
    n_words = _clamp_to_size(
        F.col("cut.left") - earlier_copies * _word_count(text), _word_count(text)
    )
    at_cut = (
        rows.filter(F.col("key") == F.col("cut.key"))
        .withColumn("n_words", n_words)
        .filter("n_words > 0")
    )
    shortened = at_cut.select(
        F.col("row")
        .withField("text", _first_words(text, F.col("n_words")))
        .alias("row")
    )
    return whole.union(shortened).select("row.*")


def _with_budget_and_position(
    documents: DataFrame, recipe: MixRecipe, size: Column
) -> DataFrame:
    """Every row with its source's budget and its ``position``: the size of what comes before it in the source."""
    sized = documents.select(
        "doc_id",
        *_keys(recipe),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    sized, totals = materialize_with_metrics(
        sized, n_rows=F.count("*"), size=F.coalesce(F.sum("size"), F.lit(0))
    )
    range_rows = (
        totals["n_rows"]
        // (_RANGES_PER_PARTITION * get_shuffle_partitions(documents.sparkSession))
        + 1
    )
    sources = sized.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / range_rows).alias("n_ranges"),
    )
    budgets, budget_bytes = pin_and_weigh(
        _with_budgets(sources, recipe, recipe.total_share * totals["size"])
    )
    ranged = lookup(sized, budgets, ["origin"], table_bytes=budget_bytes)
    ranged = ranged.withColumn(
        "range", F.floor(hash_to_unit_interval(F.col("key")) * F.col("n_ranges"))
    )
    range_sizes = ranged.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    range_starts = range_sizes.select(
        "origin",
        "range",
        _cumulative_size_before(["origin"], "range").alias("range_start"),
    )
    position = F.col("range_start") + _cumulative_size_before(
        ["origin", "range"], "key", "doc_id"
    )
    return lookup(ranged, range_starts, ["origin", "range"]).withColumn(
        "position", position
    )


def _with_budgets(sources: DataFrame, recipe: MixRecipe, total: float) -> DataFrame:
    """Add each source's ``target``, and the whole ``epochs`` and the ``rest`` that make it up.

    Sources reach their limit in order of limit per weight. Supposing that those before some source have, the
    others share the remainder at some level per weight; the highest such level is the true one.
    """
    given = (
        recipe.weights.filter(F.col("weight") > 0)
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    limit = F.col("source_size") * float(recipe.max_epochs)
    weight = F.col("weight").cast("double")
    in_order = Window.orderBy(limit / weight, "origin")
    filled = F.sum(F.when(weight.isNotNull(), limit)).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    backwards = Window.orderBy((limit / weight).desc(), F.desc("origin")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    level = (float(total) - F.coalesce(filled, F.lit(0.0))) / F.sum(weight).over(
        backwards
    )
    target = F.least(
        limit,
        F.coalesce(weight * F.max("level").over(Window.partitionBy()), F.lit(0.0)),
    )
    return (
        sources.join(given, "origin", "left")
        .withColumn("level", level)
        .withColumn("target", target)
        .withColumn("budget", F.least(F.round("target").cast("bigint"), F.floor(limit)))
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
        .drop("weight", "level", "budget")
    )


def _null_safe_source_key() -> Column:
    """The source in a struct, which joins with its like even when it holds null."""
    return F.struct("source").alias("origin")


def _keys(recipe: MixRecipe) -> list[Column]:
    return [
        _null_safe_source_key(),
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("key"),
    ]


def _cumulative_size_before(keys: Sequence[str], *order: str) -> Column:
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(so_far) - F.col("size")


def _clamp_to_size(wanted: Column, size: Column) -> Column:
    return F.least(F.greatest(wanted, F.lit(0)), size)


def _word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("bigint")


def _first_words(text: Column, n_words: Column) -> Column:
    spaced_words = F.split(
        text,
        f"(?<=[^{ASCII_WHITESPACE}])(?=[{ASCII_WHITESPACE}]+[^{ASCII_WHITESPACE}])",
    )
    return F.array_join(F.slice(spaced_words, 1, n_words.cast("int")), "")
