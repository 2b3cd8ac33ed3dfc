"""Helpers for running vectorized code on executors over size-bounded batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import starload
from starload.filesystem import Folder
from starload.llm.arrays import batch_slices
from starload.scratch import new_scratch_path

# Intermediate arrays use tens of times as much memory as the input text.
TEXT_BATCH_BYTES = 2 << 20
# Spark holds several off-heap copies of a batch, on both the JVM and Python sides of each task.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_batch_slices(
    texts: pa.Array, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each, without splitting any text."""
    return batch_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def split_record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, releasing unused Arrow memory after each input batch."""
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"]):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession,
    text: Column | str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply an Arrow UDF to whole texts. Each task calls ``make_transform`` once and applies the result per batch."""
    prepare_session(spark)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in split_record_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            transform = transform or make_transform()
            yield transform(batch["text"].cast(pa.string()))

    return F.arrow_udf(compute_batches, return_type)(text_or_empty(text))


def prepare_session(spark: SparkSession) -> None:
    """Make this library importable on executors where it isn't installed.

    Also sets an Arrow batch size suited to long texts, unless the session already configures one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    _ship_package_once(spark.sparkContext)


@cache
def _ship_package_once(context: SparkContext) -> None:
    spark = SparkSession.getActiveSession() or SparkSession(context)
    package_dir = Path(starload.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for path in sorted(package_dir.rglob("*.py")):
            zip_file.write(path, path.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.create_file("starload-modules.zip", archive.getvalue())
    context.addPyFile(folder.child("starload-modules.zip"))
