"""Read and build manifests, which map each file to its feed, branch and run.

Within a run, ``file_id`` also defines the file order.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.rows import any_null, require_columns
from starload.sources.tables import SCHEMAS


def read_manifest(
    spark: SparkSession, path: str, run_date: date | None = None
) -> DataFrame:
    """Read a manifest from Parquet or, if the path ends in ``.csv``, from CSV with a header.

    ``run_date`` selects one run from a manifest that has that column. A manifest without it is a
    static list of files, which is assigned ``run_date``, defaulting to today. The current date is
    read once, so a run that continues past midnight still produces one snapshot.

    Raises ``ValueError`` if an entry is incomplete or has a duplicate ``file_id``.
    """
    entries = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    if "run_date" not in entries.columns:
        entries = entries.withColumn("run_date", F.lit(run_date or date.today()))
    schema = StructType.fromDDL(SCHEMAS["branch_files"])
    require_columns(entries, schema.names, path)
    entries = entries.select(
        *(F.col(field.name).try_cast(field.dataType) for field in schema)
    )
    validation = entries.groupBy("file_id").agg(
        ((F.count("*") > 1) | F.bool_or(any_null(schema.names))).alias("flawed")
    )
    if invalid_entry := validation.filter("flawed").first():
        raise ValueError(
            f"{path} has a repeated or incomplete entry for file_id {invalid_entry.file_id}"
        )
    return entries.filter(F.col("run_date") == run_date) if run_date else entries


def build_manifest(
    spark: SparkSession,
    feed: str,
    branch_by_uri: Mapping[str, int],
    run_date: date | None = None,
) -> DataFrame:
    """Build a single-run manifest from a mapping of file URI to branch ID, preserving the mapping's order."""
    effective_date = run_date or date.today()
    entries = [
        (file_id, effective_date, feed, branch_id, uri)
        for file_id, (uri, branch_id) in enumerate(branch_by_uri.items(), 1)
    ]
    return spark.createDataFrame(entries, SCHEMAS["branch_files"])
