import hashlib
from pathlib import Path

import pytest

import corpus_pipeline
from storepulse.llm import jobs
from storepulse.session import materialize, create_scratch_folder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    BOILERPLATE,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_its_injected_test_data(spark, sample_corpus):
    docs_df = jobs.read_table(spark, sample_corpus, "documents")
    benchmark_text = jobs.read_table(spark, sample_corpus, "benchmark").first().text
    injected_texts = {
        # Synthetic insults.
        9001: f"{generate_text(1, 40)} stupid idiot, worthless moron {generate_text(2, 40)} loser",
        9002: f"{generate_text(3, 80)}\n{BOILERPLATE}",
        9003: f"{generate_text(4, 80)}\n{BOILERPLATE}",
        9004: f"{generate_text(5, 80)}\n{BOILERPLATE}",
        9005: generate_text(6, 200),
        9006: generate_text(6, 199),
        9007: f"{generate_text(7, 50)} {benchmark_text} {generate_text(8, 50)}".replace(
            "\n", " "
        ),
    }
    rows = [
        (doc_id, text, "en", "made up", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    schema, rows_by_stage = docs_df.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = materialize(stage(spark, docs_df, sample_corpus))
        rows_by_stage[name] = {
            row.doc_id: row for row in docs_df.filter("doc_id > 9000").collect()
        }
    removed_ids = [
        injected_texts.keys() - rows.keys() for rows in rows_by_stage.values()
    ]
    assert removed_ids == [
        {9001},
        {9001},
        {9001, 9006},
        {9001, 9006, 9007},
        {9001, 9006, 9007},
    ]
    trimmed_row = rows_by_stage["line_dedup"][9002]
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        generate_text(3, 80),
        len(generate_text(3, 80)),
    )
    assert rows_by_stage["line_dedup"][9004].text == injected_texts[9004]
    digest = hashlib.sha256(trimmed_row.text.encode()).hexdigest()
    assert rows_by_stage["byte_bpe"][9002].decoded_sha256 == digest
    assert 750 < docs_df.count() < 950


@pytest.mark.parametrize("source", ["awkward_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(request, spark, source):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(source))
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    retained_ids = sorted(row.doc_id for row in result_df.collect())
    # IDs 6, 7, 8 and two rows with ID 5 contain benchmark items; other dropped rows are duplicates.
    assert retained_ids == (
        [-3, 1, 3, 4, 5, 9, 11] if source == "awkward_corpus" else []
    )


def test_pipeline_with_trained_model_handles_edge_cases_and_cleans_up_intermediates(
    spark, tmp_path
):
    # Synthetic insults.
    labelled_docs = [
        (100 + n, generate_text(n, 40) + " you stupid idiot" * (n % 3 == 0))
        for n in range(60)
    ]
    labels = [(100 + n, int(n % 3 == 0)) for n in range(60)] + [
        (1, 0),
        (5, None),
        (None, 1),
    ]
    corpus = write_corpus(tmp_path, EDGE_CASE_DOCUMENTS + labelled_docs, labels=labels)
    scratch_dir = Path(create_scratch_folder(spark).path.removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*/rows"))
    retained_ids = {row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()}
    assert retained_ids & set(range(100, 160)) == {100 + n for n in range(60) if n % 3}
    assert {-3, 1, 3, 5, 6, 11, 2**62} <= retained_ids
    assert len(set(scratch_dir.glob("*/rows")) - existing_paths) == 1
