"""Sample data for the corpus operator tests. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.rows import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c ",
        "x",
        "same text",
        "same text",
        "12345 67.8 %",
        "\0 nul\0",
    ),
    *(
        "it's they're we've I'm he'll she'd 'r 'v 'l 'll' ''s !'s 'S o'clock",
        "a  b \n\n c\n d\t\te  ",
    ),
    *(
        "Straße İstanbul ΟΔΟΣ ǅ ﬁ e\u0301 \u212b",
        "杂费日本語のテキスト 한국어",
        "\U0001f600\U0001f469\u200d\U0001f4bb ½ ²",
    ),
    *(
        "a\xa0 b\x85 c\u2003 d\u3000\ne\x1c f\u200b g",
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> '<|endoftext|>s",
    ),
]

# Names that operators use for output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = "id key row size lot group block origin score n_tokens sketch digest section rank hood a.b c`d".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls."""
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(
    rng: Random, n_words: int, syllables: str = "ba ko mi tu re sa no li ve du"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
