"""License detection by hashing normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers, copyright
lines and spelling variants are ignored, while any other change in wording prevents a match. The join key is a
digest, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import license_texts
from starload.operators.joins import lookup

# Spelling variants mapped to their canonical form.
_EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Equivalent phrases are matched with whitespace removed, since they can wrap across lines.
_EQUIVALENT_PHRASES = {"copyrightowner": "copyrightholder"}

_DECORATION_PATTERN = r"[^\p{L}\p{N}\n]*"
# A wrapped line in the license body can also start with "copyright"; in that case one of these follows the word.
_MID_SENTENCE_PATTERN = r"\h*(?:[,.;\n]|(?:and|holders?|interest|laws?|license|notices?|owners?|statements?)\b)"
_COPYRIGHT_LINE_PATTERN = rf"(?:copyright\b(?!{_MID_SENTENCE_PATTERN})|©|\(c\)\h*\d{{4}}).*(?:\n{_DECORATION_PATTERN}all rights reserved{_DECORATION_PATTERN}$)?"
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z])[.)]\h"


def scan_licenses(
    documents: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each full ``text``, and each of its paragraphs and lines, against ``known_licenses``.

    ``known_licenses`` has a ``license_id`` and ``text`` for each variant and defaults to `standard_licenses`.
    Returns each document's ``doc_id``, the ``digest`` of its full normalized text, the ``license_id`` matching
    that full text (or null), and the sorted ``license_ids`` of all matches in it.

    Null and empty texts get the digest of the empty string and no license. Long texts are never truncated. Rows
    are deduplicated on ``doc_id`` (including null) and digest. If several licenses share a text, all are listed
    and ``license_id`` is the smallest. Other columns are ignored, and empty input yields empty output.
    """
    known_licenses = (
        standard_licenses(documents.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    digests = known_licenses.select(
        "license_id", _digest(_normalize_lines(F.col("text"))).alias("part_digest")
    )
    digests = digests.filter(F.col("part_digest") != _digest(F.lit(""))).distinct()
    lines = F.col("lines")
    parts = F.array_union(
        F.split(lines, "\n"),
        F.filter(F.split(lines, "\n\n"), lambda part: part != lines),
    )
    matches = (
        documents.select("doc_id", _normalize_lines(F.col("text")).alias("lines"))
        .select(
            "doc_id",
            _digest(lines).alias("digest"),
            F.transform(parts, _digest).alias("parts"),
        )
        .select(
            "doc_id",
            "digest",
            F.posexplode(F.concat(F.array("digest"), "parts")).alias(
                "place", "part_digest"
            ),
        )
        .transform(lookup, digests, ["part_digest"])
        .filter((F.col("place") == 0) | F.col("license_id").isNotNull())
    )
    return matches.groupBy("doc_id", "digest").agg(
        F.min(F.when(F.col("place") == 0, F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set("license_id")).alias("license_ids"),
    )


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the bundled license variants: full texts with and without a title, headers, notices and SPDX tags."""

    def to_dataframe(variants: list[tuple[str, str]]) -> DataFrame:
        rows = (
            F.struct(F.lit(license_id).alias("license_id"), F.lit(text).alias("text"))
            for license_id, text in variants
        )
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))

    names = to_dataframe(
        [
            (key, name)
            for key, aliases in license_texts.LICENSE_NAMES.items()
            for name in (key, *aliases)
        ]
    )
    prefix = F.explode(
        F.lit([*license_texts.NOTICE_PREFIXES, "SPDX-License-Identifier: "])
    )
    notices = names.withColumn("opening", prefix).select(
        "license_id", F.concat("opening", "text").alias("text")
    )
    full_texts = [
        (key, title + text)
        for key, text in license_texts.FULL_TEXTS.items()
        for title in ("", *license_texts.LICENSE_TITLES[key])
    ]
    return notices.unionByName(
        to_dataframe(
            [
                *full_texts,
                *license_texts.LICENSE_HEADERS,
                *license_texts.RIGHTS_RESERVED_NOTICES.items(),
            ]
        )
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read license texts from a folder of ``<license_id>.txt`` files, such as the SPDX license list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))


def _normalize_lines(text: Column) -> Column:
    """Normalize text to the letters and digits used for matching, preserving line breaks."""
    lowercased = _replace_all(
        F.lower(F.coalesce(text, F.lit(""))),
        {"\r\n": "\n", "\r": "\n", **_EQUIVALENT_WORDS},
    )
    stripped = F.regexp_replace(
        lowercased,
        rf"(?md)^{_DECORATION_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    return F.regexp_replace(stripped, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    return F.sha2(_replace_all(lines, {"\n": "", **_EQUIVALENT_PHRASES}), 256)


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
