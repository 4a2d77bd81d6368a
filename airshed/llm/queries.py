"""Predefined corpus queries. Each applies one operator with production settings to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import bpe, presets, top_k
from airshed.llm.embedding_dedup import find_near_duplicate_vectors
from airshed.llm.language_id import fit_language_identifier, identify_language
from airshed.llm.line_dedup import drop_repeated_lines
from airshed.llm.minhash import MinHashOptions, find_near_duplicates
from airshed.llm.mixing import mix_sources
from airshed.llm.passage_dedup import drop_repeated_passages
from airshed.llm.toxicity import fit_toxicity, score_toxicity
from airshed.llm.url_filter import evaluate_url_rules, build_rule_table
from airshed.sources.inputs import ensure_min_parallelism, table_path


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return ensure_min_parallelism(
        spark.read.parquet(table_path(data_dir, table)).select(*columns)
    )


def _in_fold(n_folds: int, fold: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds} = {fold}"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the rule for its own URL or a block on one of its aliases."""
    evaluated = evaluate_url_rules(
        _read_table(spark, data_dir, "pages", "page_id", "url", "html"),
        build_rule_table(spark, presets.URL_RULES),
    )
    return evaluated.drop("url")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words.

    Return each document's repeated and removed word counts and the digest of its remaining text.
    """
    word_count_template = (
        "aggregate({}, 0L, (total, span) -> total + span.end - span.start)"
    )
    return drop_repeated_passages(
        _read_table(spark, data_dir, "documents", "doc_id", "text"), min_words=50
    ).selectExpr(
        "doc_id",
        "size(repeated_spans) > 0 AS has_repeat",
        f"{word_count_template.format('repeated_spans')} AS n_repeated_words",
        f"{word_count_template.format('removed_spans')} AS n_removed_words",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    return bpe.encode(
        docs, presets.multilingual_tokenizer(), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        _read_table(spark, data_dir, "documents", "doc_id", "text"),
        MinHashOptions(shingle_words=4),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, using a cosine similarity threshold of 0.93 within each label."""
    vectors = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    return find_near_duplicate_vectors(vectors, threshold=0.93, within="label")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are marked ``held_out`` and not used in training."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = _in_fold(3, 1)
    identifier = fit_language_identifier(docs.where(f"NOT ({held_out})"))
    return identify_language(docs.drop("lang"), identifier).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate common lines and return each document's line counts and the digest of its remaining text."""
    cleaned = drop_repeated_lines(
        _read_table(spark, data_dir, "documents", "doc_id", "text"), presets.LINE_RULES
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the labels of the 20% marked ``held_out``."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = _in_fold(5, 0)
    train_labels = spark.read.parquet(table_path(data_dir, "labels")).where(
        f"NOT ({held_out})"
    )
    scored = score_toxicity(docs, fit_toxicity(docs, train_labels))
    return scored.selectExpr("doc_id", f"{held_out} AS held_out", "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector by quantised inner product, excluding self-matches."""
    vectors = top_k.quantise_vectors(
        _read_table(spark, data_dir, "embeddings", "vec_id", "embedding"), scale=256
    )
    return top_k.search(
        top_k.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    return mix_sources(docs, presets.RECIPE).select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens"
    )
