"""Test that each corpus pipeline stage changes only the documents it targets."""

import corpus_pipeline
from tests.llm.corpus import generate_text, table
from tillhouse.scratch import materialize
from tillhouse.sources.export import read_table


def write_corpus(spark, corpus_dir, rows, benchmark_rows):
    docs = (
        (doc_id, text, "xx", "web", text and len(text) or 0) for doc_id, text in rows
    )
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table(spark, docs, schema).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean = {n: generate_text(n, 200) for n in range(30)} | {
        30: generate_text("long", 3000)
    }
    benchmark_text = generate_text("item", 30)
    unique_text = generate_text("own", 150) + "?"
    low_quality = {
        40: "too short",
        41: generate_text(41, 200).replace(" ", "### "),
        42: None,
    }
    duplicates = {50: clean[1], 51: clean[30] + " indeed"}
    overlapping = {
        60: unique_text + clean[2][:500],
        70: f"{generate_text(70, 150)} {benchmark_text}",
    }
    rows = [*(clean | low_quality | duplicates | overlapping).items(), (0, clean[0])]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])

    docs_df = source_df = read_table(spark, corpus_dir, "documents")
    expected_by_stage = [
        clean | duplicates | overlapping,
        clean | overlapping,
        clean | overlapping | {60: unique_text},
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, [*expected_by_stage, clean | {60: unique_text}]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        output_rows = docs_df.collect()
        assert docs_df.dtypes == source_df.dtypes
        assert {row.doc_id: row.text for row in output_rows} == expected
        assert all(row.n_chars == len(row.text) for row in output_rows)
    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).filter(
        "first_token = 0"
    )
    assert sorted(row.doc_id for row in plan_df.collect()) == [*clean, 60]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
