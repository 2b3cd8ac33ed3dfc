"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns, including any
extra ones, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import Folder
from starload.llm import jobs
from starload.llm.jaccard import drop_near_duplicates
from starload.llm.mixing import mix_documents
from starload.scratch import new_scratch_path
from starload.session import build_session

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not confidently classified as a language in ``lang``.

    If no document has a language label to train on, no language can be identified and all documents are dropped.
    """
    return docs.filter(
        jobs.build_language_model(docs).predict(spark)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents similar to the toxic examples in the ``labels`` table. With no such examples, keep them all."""
    return docs.filter(
        jobs.build_toxicity_model(docs, sf_dir).judge(spark)["score"]
        < jobs.TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target by dropping documents or repeating them (same id), and truncating one."""
    mixed = mix_documents(docs, jobs.build_mix_recipe(docs))
    return (
        mixed.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and sequence position. Every copy of a document is packed."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``output_dir`` (default: the session's scratch directory) and
    read back by the next stage. Nothing is overwritten. With ``resume``, stages completed by an earlier run on the
    same input are skipped, and a partially written stage is retried in ``<stage>-2``, ``<stage>-3`` and so on.
    """
    output = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if output.exists(name) and not resume:
            raise FileExistsError(
                f"{output.child(name)} already exists; resume that run or name a new folder"
            )
        stage_dir = _resolve_stage_dir(output, name)
        if not output.exists(stage_dir):
            stage(spark, docs, sf_dir).write.parquet(output.child(stage_dir))
        docs = spark.read.parquet(output.child(stage_dir))
    return docs


def _resolve_stage_dir(output: Folder, stage_name: str) -> str:
    candidates = chain(
        [stage_name], (f"{stage_name}-{attempt}" for attempt in count(2))
    )
    return next(
        name
        for name in candidates
        if output.exists(f"{name}/_SUCCESS") or not output.exists(name)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets one Parquet folder per stage",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that are finished there",
    )
    options = parser.parse_args(argv)
    run(build_session(options.master), options.data, options.output, options.resume)


if __name__ == "__main__":
    main()
