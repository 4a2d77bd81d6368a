"""Test corpus queries against SQL, tiktoken and held-out labels, using the input tables plus edge-case rows."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airshed.llm import queries, queries_sql
from airshed.llm.presets import RECIPE, multilingual_tokenizer
from airshed.sources.inputs import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_as_dicts
from tests.llm.test_bpe import build_tiktoken_encoding

TABLES = ("documents", "embeddings", "pages", "labels")


@pytest.fixture(scope="module")
def corpus(medium_tables, tmp_path_factory) -> str:
    """Copy each input table, appending a row of nulls and duplicates of its first rows, all with new IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        source = pq.read_table(table_path(medium_tables, name))
        extra_rows = [
            {**row, source.column_names[0]: 10**6 + n}
            for n, row in enumerate([{}, *source[:3].to_pylist() * 2])
        ]
        pq.write_table(
            pa.concat_tables([source, pa.Table.from_pylist(extra_rows, source.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def join_with_input_table(result_df, data_dir: str, table_name: str) -> pd.DataFrame:
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(table_path(data_dir, table_name)), on="doc_id")
    )


def compute_hash_buckets(ids: pd.Series, n_buckets: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "minhash_dedup",
        "embedding_dedup",
        "line_dedup",
        "nearest_vectors",
    ],
)
def test_query_matches_sql(spark, corpus, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(corpus, table)}'")
        expected = pa.table(conn.sql(getattr(queries_sql, f"{name.upper()}_SQL")))
    assert_same_rows(getattr(queries, name)(spark, corpus), expected)


def test_token_digests_match_tiktoken(spark, corpus):
    reference = build_tiktoken_encoding(multilingual_tokenizer().ranks)
    actual = join_with_input_table(
        queries.bpe_round_trip(spark, corpus), corpus, "documents"
    ).fillna({"text": ""})
    assert len(actual) == pq.read_metadata(table_path(corpus, "documents")).num_rows
    for row in actual.itertuples():
        ids = np.array(reference.encode_ordinary(row.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row.text.encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_passage_dedup_empties_later_duplicates_and_preserves_documents_without_repeats(
    spark, corpus
):
    actual = (
        join_with_input_table(queries.passage_dedup(spark, corpus), corpus, "documents")
        .fillna({"text": ""})
        .sort_values("doc_id")
    )
    n_words = actual.text.map(lambda text: len(text.encode().split()))
    is_duplicate = actual.text.duplicated() & (n_words >= 50)
    unique_docs = actual[~actual.has_repeat]
    assert (
        is_duplicate.any()
        and (actual.n_removed_words[is_duplicate] == n_words[is_duplicate]).all()
    )
    assert len(unique_docs) > len(actual) / 2
    assert unique_docs.kept_sha256.tolist() == [
        hashlib.sha256(text.encode()).hexdigest() for text in unique_docs.text
    ]


def test_language_prediction_accuracy_on_held_out_documents(spark, corpus):
    actual = join_with_input_table(
        queries.language_predictions(spark, corpus), corpus, "documents"
    )
    assert (
        actual.held_out.equals(compute_hash_buckets(actual.doc_id, 3) == 1)
        and actual.score.between(0, 1).all()
    )
    assert (actual.lang == actual.lang_pred)[
        actual.held_out
    ].mean() > 0.97 and actual.rejected.mean() < 0.01


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_tables
):
    actual = join_with_input_table(
        queries.toxicity_scores(spark, large_tables), large_tables, "labels"
    )
    assert actual.held_out.equals(compute_hash_buckets(actual.doc_id, 5) == 0)
    held_out = actual[actual.held_out]
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.8
        and held_out.predicted[held_out.toxic == 0].mean() < 0.02
    )


def test_source_mix_matches_recipe_proportions(spark, large_tables):
    mixed = pd.DataFrame(collect_as_dicts(queries.source_mix(spark, large_tables)))
    shares = mixed.groupby("domain").n_tokens.sum() / mixed.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(
        {"web": 0.5, "news": 0.3, "books": 0.2}, abs=0.01
    )
    assert (
        not mixed.duplicated(["doc_id", "epoch"]).any()
        and mixed.epoch.max() == RECIPE.max_epochs - 1
    )
