"""Write decoded rows to a landing directory, partitioned by feed and run date."""

from __future__ import annotations

from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import Folder
from starload.scratch import materialize, new_scratch_path, spooled
from starload.sources.fetch import read_manifest_files
from starload.sources.sheets import get_data_rows, decode, build_file_report
from starload.sources.tables import LINEAGE_COLUMNS


def land_runs(files: DataFrame, landing_dir: str) -> DataFrame:
    """Write each run's rows to ``feed=<feed>/run_date=<day>`` under the new directory ``landing_dir``.

    A run in which no file loaded gets no partition, so downstream jobs can distinguish an outage from
    a run whose files were empty. Returns each run's counts and whether its partition exists.
    """
    folder = Folder(files.sparkSession, landing_dir)
    with spooled(decode(files.drop("source_uri"))) as sheets:
        run_stats = materialize(
            build_file_report(sheets)
            .groupBy("feed", "run_date")
            .agg(
                F.count("*").alias("files_listed"),
                F.count_if(F.col("status") == "ok").alias("files_loaded"),
                F.sum("n_rows").alias("rows_extracted"),
            )
        )
        loaded_runs = run_stats.filter("files_loaded > 0").collect()
        if loaded_runs:
            rows = get_data_rows(sheets).select(
                "feed", *LINEAGE_COLUMNS, "headers", "texts"
            )
            rows.hint("rebalance", "feed", "run_date").write.partitionBy(
                "feed", "run_date"
            ).parquet(landing_dir)
    nonempty_runs = _list_landed_runs(folder)
    for run in loaded_runs:
        if (run.feed, run.run_date) not in nonempty_runs:
            folder.make_folder(
                f"feed={quote(run.feed, safe=' ')}/run_date={run.run_date}"
            )
    written_keys = [
        f"{run_date} {feed}" for feed, run_date in _list_landed_runs(folder)
    ]
    return run_stats.withColumn(
        "written", F.concat_ws(" ", "run_date", "feed").isin(written_keys)
    )


def empty_run_guard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the manifest's runs to a landing directory and report which were skipped because no file loaded.

    Returns one row per feed and run. A file with headers but no rows counts as loaded. ``output_dir`` must
    not already exist.
    """
    return land_runs(
        read_manifest_files(spark, data_dir),
        output_dir or new_scratch_path(spark, "landing"),
    )


def _list_landed_runs(folder: Folder) -> set[tuple[str, date]]:
    return {
        (
            unquote(feed_dir.removeprefix("feed=")),
            date.fromisoformat(run_dir.removeprefix("run_date=")),
        )
        for feed_dir in folder.names(".")
        if feed_dir.startswith("feed=")
        for run_dir in folder.names(feed_dir)
    }
