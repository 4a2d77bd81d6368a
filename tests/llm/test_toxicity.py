"""Test the toxicity classifier on held-out texts. The insults are nonsense words invented for these tests."""

import random

import pytest

from airshed.llm.toxicity import ToxicityOptions, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    preserves_conflicting_columns,
    collect_as_dicts,
    table,
    add_conflicting_columns,
    words,
)

INSULTS = ("blorpface", "zunk", "grubnik", "fjordmuppet", "knäppskalle")
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_document_text(doc_id: int, n_words: int = 80) -> str:
    """Generate a document's text. Every fifth document has one insult per 25 words, all in its second half."""
    rng = random.Random(doc_id)
    tokens = words(n_words, doc_id, ("north", "south")[doc_id % 2])
    for position in (
        rng.sample(range(n_words // 2, n_words), n_words // 25)
        if doc_id % 5 == 0
        else ()
    ):
        tokens[position] = rng.choice([str, str.upper, "{}!".format])(
            rng.choice(INSULTS)
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(doc_id, generate_document_text(doc_id)) for doc_id in range(400)] + [
        (0, generate_document_text(0)),
        (None, generate_document_text(5)),
        (400, None),
        (401, ""),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(403)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    near_duplicates = [
        (
            500 + i,
            f"{generate_document_text(10)} {generate_document_text(15, 300)} quaintword {i}",
        )
        for i in range(60)
    ]
    docs = docs + near_duplicates
    labels = labels + [(doc_id, 1) for doc_id, _ in near_duplicates]
    return fit_toxicity(
        add_conflicting_columns(table(spark, docs), "toxic"),
        add_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text"),
    )


def test_toxic_dictionary_contains_discriminative_terms(model):
    assert {
        window.decode() for window in model.dictionaries.toxic[: len(INSULTS)]
    } == set(INSULTS)
    assert b"quaintword" not in model.dictionaries.toxic
    assert set(model.dictionaries.toxic).isdisjoint(model.dictionaries.ordinary)
    assert (
        sum(map(len, model.dictionaries.ordinary)) <= ToxicityOptions().dictionary_bytes
    )


def test_classifies_held_out_documents_correctly(spark, small_pieces, model):
    rows = [
        (doc_id, generate_document_text(doc_id)) for doc_id in range(1000, 1200)
    ] + [(doc_id, generate_document_text(doc_id, 60_000)) for doc_id in (2000, 2001)]
    actual = collect_as_dicts(
        score_toxicity(
            add_conflicting_columns(table(spark, rows + rows[:3]), "score"), model
        )
    )
    assert len(actual) == len(rows) + 3 and preserves_conflicting_columns(actual)
    assert all(
        row["predicted"] == (row["score"] >= 0.5) == (row["doc_id"] % 5 == 0)
        for row in actual
    )
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_texts_without_words_score_zero(spark, model):
    actual = collect_as_dicts(
        score_toxicity(table(spark, [(None, None), (1, ""), (2, " ?! ")]), model)
    )
    assert [(row["score"], row["predicted"], row["n_windows"]) for row in actual] == [
        (0, 0, 0)
    ] * 3
    assert collect_as_dicts(score_toxicity(table(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = table(
        spark, [(doc_id, generate_document_text(doc_id)) for doc_id in range(5)]
    )
    model = fit_toxicity(
        docs_df, table(spark, labels, LABELS_SCHEMA), ToxicityOptions(window_words=3)
    )
    actual = collect_as_dicts(score_toxicity(docs_df, model))
    assert [row["predicted"] for row in actual] == [0] * 5 and all(
        row["score"] >= 0 for row in actual
    )
