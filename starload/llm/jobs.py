"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.chat import format_chats
from starload.llm.embedding_dedup import deduplicate_embeddings
from starload.llm.fingerprints import estimate_distinct_shingles, with_fingerprint
from starload.llm.jaccard import find_near_duplicate_groups
from starload.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from starload.llm.licenses import scan_licenses
from starload.llm.mixing import MixRecipe, plan_mix, cyclic_weights
from starload.llm.packing import pack_documents
from starload.llm.token_counts import count_tokens
from starload.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from starload.llm.vocabularies import resolve_tokenizer_path
from starload.sources.tables import ensure_parallelism, table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has fewer input splits than cores.

    Text processing costs far more than the scan, so the extra parallelism is worth the shuffle.
    """
    return ensure_parallelism(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def held_out() -> Column:
    """Flag the 25% of documents that are excluded from training and reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    ).alias("held_out")


def build_language_model(documents: DataFrame) -> LanguageModel:
    return train_language_model(
        documents.filter(~held_out()), resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )


def build_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    labels = documents.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return train_toxicity_model(documents, labels.filter(~held_out()))


def build_mix_recipe(documents: DataFrame) -> MixRecipe:
    """Build a recipe with source weights cycling through 3, 1, 2, a budget of 1.5x the corpus and a two-epoch cap."""
    return MixRecipe(
        cyclic_weights(documents, (3, 1, 2)), total_share=1.5, max_epochs=2
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences and add a CRC32 checksum of each chunk's token ids."""
    chunks = pack_documents(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed 2048-token sequences."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license that matches each document's full text, and the licenses whose notices it contains."""
    return scan_licenses(read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated distinct shingle count."""
    fingerprints = with_fingerprint(read_documents(spark, data_dir))
    return fingerprints.select(
        "doc_id",
        "sketch",
        estimate_distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as 2048-token training windows with loss masks."""
    return format_chats(
        spark.read.parquet(table_path(data_dir, "conversations")), SEQUENCE_TOKENS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings, linking pairs with cosine similarity >= 0.98."""
    return deduplicate_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.98
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), threshold=0.75, shingle_words=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = read_documents(spark, data_dir)
    return identify_languages(documents, build_language_model(documents)).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labeled example."""
    documents = read_documents(spark, data_dir)
    nearest = F.get("neighbours", 0)
    return score_toxicity(documents, build_toxicity_model(documents, data_dir)).select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_id"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    documents = read_documents(spark, data_dir)
    plan = plan_mix(documents, build_mix_recipe(documents))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )
