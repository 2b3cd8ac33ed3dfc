"""Format conversations as training windows within a token budget, using only built-in Spark functions.

Window boundaries are chosen from prefix sums of token counts and always fall between turns. Each window after a
conversation's first repeats the system turn and some recent history. The loss mask excludes these repeated turns,
so each assistant message is a training target exactly once.
The text is shuffled once. Only very long conversations need a range-partitioned sort first, which splits them into
sections that are formatted independently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.columns import eval_once
from starload.operators.joins import lookup, pin_and_weigh
from starload.operators.ordering import number_rows

# Chat template for one turn: TURN_START, role, newline, text, TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TEMPLATE_TOKENS = 5

_SORT_PREFIX_CHARS = 64


def format_chats(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    history_turns: int = 4,
    text_tokens: Column | None = None,
    section_turns: int = 1024,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of at most ``max_tokens``.

    Returns one row per window with ``conv_id``, ``window`` (increasing but not consecutive), ``text``, ``n_tokens``,
    ``n_repeated`` (the number of leading turns repeated from an earlier window) and ``loss_spans`` (the zero-based
    ``start`` and ``length``, in code points, of each new assistant message). ``text_tokens`` is the token count of
    each row and defaults to an estimate. Turns are never truncated: a turn that does not fit alongside the system
    turn gets a window flagged ``over_budget``.

    Each conversation is split into ``n_sections`` sections of ``section_turns`` turns, and each window belongs to
    one ``section``. The result is partitioned by ``conv_id`` and ``section``, so grouping by them adds no shuffle.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null ``conv_id`` form one
    conversation. Duplicate rows are kept as separate turns. Any number of rows may share a turn number; ties are
    broken by role (system first), then text prefix, then text hash. Other columns are ignored. Empty input returns
    an empty result.
    """
    if not 0 <= history_turns < section_turns:
        raise ValueError("history_turns must be at least 0 and less than section_turns")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    token_count = (
        estimate_tokens(text)
        if text_tokens is None
        else F.greatest(text_tokens, F.lit(0))
    )
    normalized_df = turns.select(
        F.struct("conv_id").alias("chat"),
        _turn_sort_key(role, text).alias("place"),
        role.alias("role"),
        escape(text).alias("text"),
        (token_count.cast("bigint") + TEMPLATE_TOKENS).alias("tokens"),
    )
    sections_df = _collect_section_turns(
        _with_sections(normalized_df, section_turns, history_turns)
    )
    spans = _window_spans(max_tokens, history_tokens, history_turns)
    windows_df = sections_df.select(
        "conv_id", "section", "n_sections", F.inline(eval_once(spans, _build_windows))
    )
    return windows_df.withColumn("over_budget", F.col("n_tokens") > max_tokens)


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four Latin letters, three digits or other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,4}|[0-9]{1,3}|\S"))


def escape(text: Column) -> Column:
    """Escape each ``<|`` by inserting a backslash. Already escaped sequences get another, so this is reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(window_text: Column) -> Column:
    """Parse a window into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(window_text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_targets(window_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(window_text, span["start"] + 1, span["length"])),
    )


def _turn_sort_key(role: Column, text: Column) -> Column:
    """Build a turn's sort key within its conversation. It is kept small because range partitioning samples keys."""
    text_prefix = F.substring(text, 1, _SORT_PREFIX_CHARS)
    return F.struct(
        F.isnull("turn"), "turn", role != "system", role, text_prefix, F.xxhash64(text)
    )


def _with_sections(df: DataFrame, section_turns: int, history_turns: int) -> DataFrame:
    """Assign each row a ``section``, replicating the leading system turn and recent history into later sections."""
    turn_counts_df = df.groupBy("chat").count()
    long_chats_df, n_bytes = pin_and_weigh(
        turn_counts_df.filter(F.col("count") > section_turns).select("chat")
    )
    if not n_bytes:
        return df.selectExpr(
            "*",
            "0L AS section",
            "1L AS n_sections",
            "false AS lent",
            "true AS may_open",
        )
    short_df, long_df = (
        lookup(df, long_chats_df, ["chat"], how, n_bytes)
        for how in ("left_anti", "left_semi")
    )
    rank, last_rank = (F.coalesce(name, F.lit(0)) for name in ("rank", "last"))
    is_system_prompt = (rank == 0) & (F.col("role") == "system")
    context_end_rank = F.when(is_system_prompt, last_rank).otherwise(
        F.least(rank + history_turns, last_rank)
    )
    source_section = F.floor(rank / section_turns)
    return (
        short_df.unionByName(_with_turn_rank(long_df), allowMissingColumns=True)
        .withColumn(
            "section",
            F.explode(
                F.sequence(source_section, F.floor(context_end_rank / section_turns))
            ),
        )
        .withColumn("n_sections", F.floor(last_rank / section_turns) + 1)
        .withColumns(
            {"lent": F.col("section") != source_section, "may_open": rank == 0}
        )
    )


def _with_turn_rank(df: DataFrame) -> DataFrame:
    """Add each row's zero-based ``rank`` within its conversation, and the conversation's ``last`` rank."""
    # Duplicate rows are interchangeable, so salting the sort key with the source partition id safely reduces skew.
    numbered_df = number_rows(
        df.withColumn("part", F.spark_partition_id()),
        ["chat", "place", "part"],
        "number",
    )
    bounds_df = numbered_df.groupBy("chat").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    return lookup(numbered_df, bounds_df, ["chat"]).selectExpr(
        *df.columns, "number - first AS rank", "last - first AS last"
    )


def _collect_section_turns(df: DataFrame) -> DataFrame:
    """Return one row per section with its ordered ``turns``, each with start and end token and character offsets."""
    df = df.withColumn("conv_id", F.col("chat.conv_id"))
    window_spec = Window.partitionBy("conv_id", "section").orderBy(
        F.desc("may_open"), F.desc("lent"), "place"
    )
    running_frame = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    rendered = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "text", F.lit(TURN_END)
    )
    offsets_df = df.withColumns(
        {
            "end": F.sum("tokens").over(running_frame),
            "char_end": F.sum(F.length(rendered)).over(running_frame),
        }
    )
    turn = F.struct(
        (F.col("end") - F.col("tokens")).alias("begin"),
        "end",
        (F.col("char_end") - F.length(rendered)).alias("char_begin"),
        "char_end",
        F.length("text").alias("text_chars"),
        ((F.col("role") == "system") & F.col("may_open")).alias("opens"),
        (F.col("role") == "assistant").alias("target"),
        "lent",
        rendered.alias("written"),
    )
    return offsets_df.groupBy("conv_id", "section", "n_sections").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _turn_at(index: Column | int) -> Column:
    return F.col("turns")[index]


def _system_prefix_size(start: Column, offset_field: str) -> Column:
    """Return the size, in tokens or characters, of the system turn prepended to a window starting at ``start``."""
    return F.when(
        _turn_at(0)["opens"] & (start > 0), _turn_at(0)[offset_field]
    ).otherwise(0)


def _window_token_count(start: Column, last: Column) -> Column:
    return (
        _system_prefix_size(start, "end")
        + _turn_at(last)["end"]
        - _turn_at(start)["begin"]
    )


def _window_spans(max_tokens: int, history_tokens: int, history_turns: int) -> Column:
    """Compute, for each window, the index where its history starts and the index of its first new turn."""
    first_dialogue_index = _turn_at(0)["opens"].cast("int")

    def create_span(first_new: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_size = _turn_at(first_new)["begin"] - _turn_at(start)["begin"]
            return (
                (start >= first_dialogue_index)
                & (history_size <= history_tokens)
                & (_window_token_count(start, first_new) <= max_tokens)
            )

        valid_starts = F.filter(
            F.sequence(F.greatest(first_new - history_turns, F.lit(0)), first_new),
            fits_budget,
        )
        return F.struct(
            F.coalesce(F.array_min(valid_starts), first_new).alias("start"),
            first_new.alias("new"),
        )

    def add_turn(spans: Column, index: Column) -> Column:
        extends_window = (index == first_dialogue_index) | (
            _window_token_count(F.element_at(spans, -1)["start"], index) <= max_tokens
        )
        is_covered = F.when(F.size(spans) > 0, extends_window).otherwise(
            _turn_at(index)["lent"]
        )
        return F.when(is_covered, spans).otherwise(
            F.concat(spans, F.array(create_span(index)))
        )

    empty_spans = F.array().cast("array<struct<start: int, new: int>>")
    return F.aggregate(F.sequence(F.lit(0), F.size("turns") - 1), empty_spans, add_turn)


def _build_windows(spans: Column) -> Column:
    def build_window(span: Column, index: Column) -> Column:
        start, first_new = span["start"], span["new"]
        stop = F.coalesce(F.get(spans, index + 1)["new"], F.size("turns"))
        n_prefix_turns = (_system_prefix_size(start, "end") > 0).cast("int")
        window_turns = F.concat(
            F.slice("turns", 1, n_prefix_turns),
            F.slice("turns", start + 1, stop - start),
        )
        char_offset = (
            _system_prefix_size(start, "char_end")
            - _turn_at(start)["char_begin"]
            - len(TURN_END)
        )

        def build_loss_span(turn: Column) -> Column:
            text_start = turn["char_end"] - turn["text_chars"] + char_offset
            return F.struct(
                text_start.cast("int").alias("start"),
                turn["text_chars"].alias("length"),
            )

        target_turns = F.filter(
            F.slice("turns", first_new + 1, stop - first_new),
            lambda turn: turn["target"],
        )
        return F.struct(
            (F.shiftleft("section", 32) + index).alias("window"),
            F.array_join(window_turns["written"], "").alias("text"),
            _window_token_count(start, stop - 1).alias("n_tokens"),
            (n_prefix_turns + first_new - start).alias("n_repeated"),
            F.transform(target_turns, build_loss_span).alias("loss_spans"),
        )

    return F.transform(spans, build_window)
