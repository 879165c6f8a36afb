"""Tests for the corpus pipeline. The corpus, including its "toxic" words, is synthetic."""

import corpus_pipeline
from tests.llm.samples import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    table,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint"


def write_tables(spark, output_dir, docs, labels, benchmark_items):
    doc_rows = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in docs
    ]
    table(spark, doc_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path, encode):
    passage = generate_text(500, 70)
    question = generate_text(501, 15)
    clean = [(n, generate_text(n, 100)) for n in range(200)]
    toxic = [
        (n, f"{generate_text(n, 50)} snarf zlorp {generate_text(n + 300, 50)}")
        for n in range(300, 320)
    ]
    duplicates = [(400, clean[0][1]), (401, clean[1][1] + " and more")]
    with_passage = [
        (410, f"{generate_text(410, 60)}[{passage}]"),
        (411, f"({passage}){generate_text(411, 60)}"),
    ]
    contaminated = [(420, f"{generate_text(420, 60)} {question}")]
    labels = [(n, 0) for n, _ in clean] + [(n, 1) for n, _ in toxic[:15]]
    all_rows = (
        clean
        + toxic
        + duplicates
        + with_passage
        + contaminated
        + make_edge_case_documents()
    )
    write_tables(spark, tmp_path, all_rows, labels, [(1, question)])

    distinct_edge_cases = list(set(make_edge_case_documents()))
    without_passage = [
        (doc_id, text.replace(passage, "")) for doc_id, text in with_passage
    ]
    expected_by_stage = [
        clean + duplicates + with_passage + contaminated + make_edge_case_documents(),
        clean + with_passage + contaminated + distinct_edge_cases,
        clean + without_passage + contaminated + distinct_edge_cases,
        clean + without_passage + distinct_edge_cases,
    ]
    docs = input_docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert to_multiset(docs["doc_id", "text"]) == to_multiset(expected)
        assert docs.filter("NOT n_chars <=> length(text) OR key != 'extra'").isEmpty()

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).filter(
        "start = 0"
    )
    expected_token_counts = [
        (doc_id, len(encode(text)) + 1) for doc_id, text in expected_by_stage[-1]
    ]
    assert to_multiset(pieces["doc_id", "doc_tokens"]) == to_multiset(
        expected_token_counts
    )


def test_empty_tables_return_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.collect() == [] and "sequence_id" in pieces.columns
