"""Fetch the manifest's files by URI, from a table of stored responses, or from a folder.

All three return a *files* DataFrame: the manifest's rows with ``found``, ``http_status`` and
``file_bytes``. Failures are recorded as rows, so one bad file never stops the rest. The result is
evenly partitioned across the cluster, ready to be decoded.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starload.filesystem import Folder
from starload.operators.joins import get_broadcast_limit, lookup, pin_and_weigh
from starload.operators.rows import first_matching_label
from starload.scratch import materialize, new_scratch_path
from starload.session import get_shuffle_partitions
from starload.sources import download
from starload.sources.tables import read_table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(download)

HTTP_OK, HTTP_NOT_FOUND = 200, 404


def files_from_addresses(
    manifest: DataFrame,
    request: download.Request = download.get,
    attempts: int = 3,
    pause: float = 1.0,
) -> DataFrame:
    """Download every ``source_uri`` on the executors, retrying transient failures with exponential backoff.

    Pass a custom ``request`` for a store that requires authentication. ``fetch_problem`` holds the error when
    there was no response. The result is checkpointed: files get overwritten, so refetching might give different rows.
    """
    schema = StructType(
        [*manifest.schema, *from_arrow_schema(download.RESPONSE_FIELDS)]
    )
    download_partition = partial(
        download.download_batches, request=request, attempts=attempts, pause=pause
    )
    return materialize(
        repartition_files(manifest)
        .mapInArrow(download_partition, schema)
        .withColumn("found", F.lit(True))
    )


def files_from_store(manifest: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join the manifest to stored responses on ``file_id``. Responses not in the manifest are ignored.

    Unless the manifest is too large to broadcast, they are filtered out before the shuffle, so a run
    shuffles only its own file bodies regardless of how much history the store holds.
    """
    manifest, manifest_bytes = pin_and_weigh(manifest)
    responses = answers.select(
        "file_id", "http_status", "file_bytes", F.lit(True).alias("found")
    )
    if manifest_bytes <= get_broadcast_limit(manifest.sparkSession):
        responses = lookup(
            responses,
            manifest.select("file_id"),
            ["file_id"],
            "left_semi",
            manifest_bytes,
        )
    # The join reuses these shuffles. Using the narrow manifest as the build side avoids sorting or broadcasting bodies.
    files = (
        repartition_files(manifest)
        .hint("shuffle_hash")
        .join(repartition_files(responses), "file_id", "left")
    )
    return files.fillna({"found": False})


def files_from_folder(
    manifest: DataFrame, folder: str, file_name: Column | None = None
) -> DataFrame:
    """Read the manifest's files from one folder. ``file_name`` defaults to the URI's last path segment.

    The executors open those paths directly. The folder is never listed, so other files and file naming
    conventions have no effect.
    """
    source_folder = Folder(manifest.sparkSession, folder)
    if not source_folder.exists("."):
        raise FileNotFoundError(f"there is no folder {source_folder.path}")
    name = _extract_file_name(F.col("source_uri")) if file_name is None else file_name
    folder_manifest = manifest.withColumns(
        {"address": F.col("source_uri"), "source_uri": name}
    )
    files = files_from_addresses(
        folder_manifest, download.FolderRequest(source_folder.path)
    )
    found = ~F.col("http_status").eqNullSafe(HTTP_NOT_FOUND)
    return files.withColumns({"source_uri": F.col("address"), "found": found}).drop(
        "address"
    )


def join_resends_to_manifest(manifest: DataFrame, answers: DataFrame) -> DataFrame:
    """Join resends to the manifest, keeping ``resend_id`` and ``fetched_on``. Unmatched resends are dropped."""
    resends = answers.select(
        "resend_id", "file_id", "fetched_on", "http_status", "file_bytes"
    )
    return repartition_files(
        lookup(resends, manifest, ["file_id"], "inner"), "resend_id"
    ).withColumn("found", F.lit(True))


def repartition_files(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Repartition files by a unique key. They are small but slow to process, so partition for cores, not data size."""
    return files.repartition(get_shuffle_partitions(files.sparkSession), key)


def fetch_failure_reason() -> Column:
    """Return the reason a fetch failed, or null if it succeeded."""
    return first_matching_label(
        not_found=~F.col("found"), fetch_error=~F.col("http_status").eqNullSafe(HTTP_OK)
    )


def land_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Write the fetched files to a new landing directory and return each entry's recorded outcome.

    The bodies are stored unchanged in Parquet, which avoids the small files problem and can be
    passed to ``files_from_store`` later. A failed entry is recorded with a null body.
    """
    body = F.when(fetch_failure_reason().isNull(), F.coalesce("file_bytes", F.lit(b"")))
    records = files.select(
        "file_id",
        "source_uri",
        "branch_id",
        "http_status",
        F.coalesce(fetch_failure_reason(), F.lit("fetched")).alias("outcome"),
        F.octet_length(body).cast("bigint").alias("n_bytes"),
        F.sha2(body, 256).alias("sha256"),
        body.alias("file_bytes"),
    )
    records.write.parquet(landing_dir)
    return (
        files.sparkSession.read.schema(records.schema)
        .parquet(landing_dir)
        .drop("file_bytes")
    )


def fetch_branch_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every file in the manifest, since branches overwrite theirs, and report each outcome.

    Returns one row per manifest entry: ``fetched`` with the body's size and SHA-256 digest, otherwise
    ``not_found`` or ``fetch_error``. ``output_dir`` must not already exist.
    """
    files = read_manifest_files(spark, data_dir)
    return land_files(files, output_dir or new_scratch_path(spark, "landing"))


def read_manifest_files(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Read the files listed in the manifest in ``data_dir``, optionally filtered by feed."""
    manifest = read_table(spark, data_dir, "branch_files")
    entries = manifest.where(F.col("feed") == feed) if feed else manifest
    return files_from_store(entries, read_table(spark, data_dir, "workbooks"))


def _extract_file_name(uri: Column) -> Column:
    """Extract the last segment of a plain path or of a URL's percent-decoded path."""
    # A plus sign is literal in a path, unlike in a query string, so escape it before decoding.
    url_path = F.try_url_decode(
        F.replace(F.try_parse_url(uri, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    return F.substring_index(
        F.coalesce(F.when(uri.contains("://"), url_path), uri), "/", -1
    )
