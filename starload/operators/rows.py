"""Row-level transformation and validation helpers for spreadsheet data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as log entries, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(dfs: Mapping[Key, DataFrame]) -> dict[Key, int]:
    """Count the rows of each DataFrame in a single job."""
    tagged_rows = union_by_name(
        df.select(F.lit(index).alias("frame")) for index, df in enumerate(dfs.values())
    )
    counts = dict(tagged_rows.groupBy("frame").count().collect())
    return {key: counts.get(index, 0) for index, key in enumerate(dfs)}


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a ``ValueError`` naming ``source_name`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def with_optional_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any ``columns`` missing from ``df`` as null string columns."""
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in columns if name not in df.columns}
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``withColumns`` while blocking predicate pushdown, for expensive columns that are filtered later.

    Spark pushes a filter below a projection by inlining the expression into each predicate,
    which would parse the same cell several times. It does not do this for a generator's output.
    """
    computed = df.withColumns(dict(columns))
    passthrough_columns = [name for name in computed.columns if name not in columns]
    return computed.select(*passthrough_columns, F.inline(F.array(F.struct(*columns))))


def all_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of ``columns`` are null."""
    return reduce(and_, map(F.isnull, columns))


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of ``columns`` is null. Whitespace does not count as null."""
    return reduce(or_, map(F.isnull, columns))


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    (name, condition), *remaining = conditions.items()
    label = F.when(condition, name)
    for name, condition in remaining:
        label = label.when(condition, name)
    return label
