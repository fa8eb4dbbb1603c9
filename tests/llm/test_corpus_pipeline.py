import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from changewake.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)

# The toxic term "zork" and the email address are synthetic test data.
TOXIC_DOCS = {
    n: f"{generate_text(30, n)} zork {generate_text(5, -n)} zork"
    for n in range(100, 130)
}
CLEAN_DOCS = {n: generate_text(80, n) for n in range(200, 400)}
INJECTED_DOCS = {
    500: generate_text(3000, 500),
    501: generate_text(3000, 500) + " again",
    502: f"{generate_text(40, 502)} {generate_text(20, 9000)}",
    503: f"{generate_text(40, 503)} jo@example.org",
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in TOXIC_DOCS | CLEAN_DOCS]
    rows = [*(TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS).items(), *EDGE_CASE_ROWS]
    tables = {
        "documents": with_clashing_columns(create_documents_df(spark, rows)),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(
            spark, [(1, generate_text(20, 9000))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_changes_only_targeted_documents(spark, folder, vocabulary):
    docs_df, changed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        changed_ids[name] = {
            row[0]
            for row in count_row_occurrences(input_df) - count_row_occurrences(docs_df)
        }
    assert changed_ids == {
        "toxicity": set(TOXIC_DOCS),
        "simhash_near_dedup": {2, 3, 5, 6, 501},
        "benchmark_decontamination": {502},
        "pii": {503},
    }
    pieces = pack(spark, docs_df, folder).orderBy("start").collect()
    assert {(piece.doc_id,) for piece in pieces} == set(
        count_row_occurrences(docs_df, "doc_id")
    )
    token_ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 503), "<u4"
    )
    redacted = f"{generate_text(40, 503)} <EMAIL>"
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert token_ids.tolist() == [
        *tokenizer.encode(redacted, add_special_tokens=False).ids,
        2,
    ]


def test_failed_build_resumes_from_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "built")
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError):
        corpus_pipeline.build(spark, folder, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report = corpus_pipeline.build(spark, folder, output_dir).collect()
    assert [row.stage for row in report] == ["input", *dict(stages)]
    assert [row.documents for row in report] == [243, 213, 209, 208, 208, 208]
    assert report[-1].tokens > 70_000 and report[0].text_bytes > report[-2].text_bytes
    for corpus_dir, existing_dir in ((f"{folder}/other", output_dir), (folder, folder)):
        with pytest.raises(FileExistsError):
            corpus_pipeline.build(spark, corpus_dir, existing_dir)


def test_run_on_empty_tables_returns_no_rows(spark, tmp_path):
    empty_df = table(spark, [], "doc_id long, item_id long, toxic int, text string")
    for name in ("documents", "labels", "benchmark"):
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
