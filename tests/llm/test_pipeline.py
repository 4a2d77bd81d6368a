"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from airshed.llm.presets import multilingual_tokenizer
from airshed.sources.scratch import stage
from tests.builders import build_arrow_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    collect_as_dicts,
    table,
    add_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    boilerplate = generate_text(12, "notice")
    langs = {"en": "north", "es": "south"}
    bodies = {
        doc_id: (generate_text(70, doc_id, langs[lang]), lang)
        for doc_id, lang in enumerate(["en", "en", "en", "es"] * 60)
    }
    rows = [
        (doc_id, text + f"\n{boilerplate}" * (doc_id < 3), lang, f"src{doc_id % 3}", 0)
        for doc_id, (text, lang) in bodies.items()
    ]
    near_duplicates = [
        (300 + doc_id, f"{bodies[doc_id][0]} ther\n{boilerplate}", "en", None, None)
        for doc_id in range(3)
    ]
    invalid_rows = [
        (400, None),
        (401, ""),
        (402, "12345", "en"),
        (403, generate_text(70, 1, "west")),
    ]
    edge_case_rows = [
        rows[9],
        (None, generate_text(70, "no id"), "en"),
        (500, generate_text(40_000, "long")),
    ]

    docs_df = table(spark, rows + near_duplicates + invalid_rows + edge_case_rows)
    outputs = []
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(
            transform(
                spark,
                add_conflicting_columns(docs_df, "rejected", "n_dropped", "token_ids"),
                str(tmp_path),
            )
        )
        outputs.append(collect_as_dicts(docs_df))
    lang_filtered, line_deduped, near_deduped, mixed, tokenized = outputs
    assert all(
        tuple(output[0]) == corpus_pipeline.DOCUMENT_COLUMNS for output in outputs[:-1]
    )

    def count_ids(output: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in output)

    assert (
        count_ids(lang_filtered)
        == count_ids(line_deduped)
        == Counter(row[0] for row in rows + near_duplicates + edge_case_rows)
    )
    assert {row["lang"] for row in lang_filtered} == set(langs)
    assert [row["doc_id"] for row in line_deduped if boilerplate in row["text"]] == [
        302
    ]
    assert {
        row["doc_id"] for row in line_deduped if row["n_chars"] == len(row["text"])
    } == {0, 1, 2, 300, 301}
    assert count_ids(near_deduped) == Counter([*bodies, None, 500])
    assert (
        set(count_ids(mixed)) < set(count_ids(near_deduped))
        and max(count_ids(mixed).values()) == 2
    )
    assert count_ids(tokenized) == count_ids(mixed) and all(
        row["decodes_to_text"] for row in tokenized
    )
    tokenizer = multilingual_tokenizer()
    texts = {row["doc_id"]: row["text"] for row in near_deduped}
    assert all(
        tokenizer.decode(np.frombuffer(row["token_ids"], "<u4")) == texts[row["doc_id"]]
        for row in tokenized
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        build_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert collect_as_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
