"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the SparkSession, the previous stage's output and the data folder. Its result is materialized as
Parquet in the shared checkpoint folder, so losing an executor only reruns tasks from the current stage.
Every stage accepts nulls in any column, duplicate rows and empty input, and drops any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from airshed.llm import bpe, presets
from airshed.llm.language_id import fit_language_identifier, identify_language
from airshed.llm.line_dedup import drop_repeated_lines
from airshed.llm.minhash import drop_near_duplicates
from airshed.llm.mixing import mix_sources
from airshed.sources.inputs import ensure_min_parallelism, table_path
from airshed.sources.scratch import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop documents that match no known language.

    Drops texts with no letters, and all documents if none has a label. A null ``lang`` is filled with the prediction.
    """
    classified_df = identify_language(docs, fit_language_identifier(docs))
    return (
        classified_df.where("NOT rejected")
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars`` for modified texts. No document is dropped."""
    cleaned_df = drop_repeated_lines(docs, presets.LINE_RULES)
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Texts with no words are never treated as duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample using the production mixing recipe. Documents appear once per epoch that selects them; null IDs are dropped."""
    return mix_sources(docs, presets.RECIPE).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (little-endian 32-bit integers), with ``n_tokens`` and a round-trip check flag."""
    encoded_df = bpe.encode(
        docs, presets.multilingual_tokenizer(), packed=True, round_trip=True
    )
    round_trip_expr = "decoded_text = coalesce(string(text), '') AS decodes_to_text"
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", round_trip_expr
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, transform in STAGES:
        docs = stage(transform(spark, ensure_min_parallelism(docs), sf_dir))
    return docs
