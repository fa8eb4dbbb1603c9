"""End-to-end tests that chain the CLI commands through their outputs."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changewake.llm.commands import COMMANDS, main
from changewake.llm.token_matrices import load_matrices
from tests.llm.corpora import create_documents_df, generate_text, table

# The toxic term "zork", the low-quality text and the email address are synthetic test data.
TOXIC_DOCS = {
    n: f"{generate_text(30, n)} zork {generate_text(5, -n)} zork"
    for n in range(100, 130)
}
LOW_QUALITY_DOCS = {n: f"{n} $$$ " * 20 for n in range(130, 160)}
CLEAN_DOCS = {n: generate_text(80, n) for n in range(200, 400)}
INJECTED_DOCS = {
    500: CLEAN_DOCS[200],
    501: f"{generate_text(60, 501)} {generate_text(25, 201)}",
    502: f"{generate_text(60, 502)} {generate_text(20, 9000)}",
    503: f"{generate_text(80, 503)} jo@example.org",
}
RETAINED_DOC_IDS = {*CLEAN_DOCS, 501, 503}

CLI_COMMANDS = """
train-toxicity {root}/raw {root}/labels {root}/toxicity.json
score-toxicity {root}/raw {root}/toxicity.json --output {root}/scores
drop-toxic {root}/raw {root}/toxicity.json --output {root}/civil
train-quality {root}/civil {root}/labels {root}/quality.json
grade {root}/civil {root}/quality.json 1 --output {root}/grades
select {root}/civil {root}/quality.json 1 --output {root}/good
group-near-duplicates {root}/good --output {root}/groups
drop-near-duplicates {root}/good --max-distance 3 --output {root}/distinct
cut-repeats {root}/distinct --output {root}/cut
find-leaks {root}/cut {root}/benchmark --output {root}/leaks
drop-leaks {root}/cut {root}/benchmark --output {root}/unseen
find-personal-data {root}/unseen --output {root}/spans
redact {root}/unseen --output {root}/ready
shard {root}/ready {root}/shards 2
pack {root}/ready {tokenizer} 2 --tiers 256 512 --devices 2 --output {root}/packed
write-matrices {root}/ready {root}/matrices {tokenizer} 2 --width 512
index-vectors {root}/vectors {root}/index --partitions 2
search {root}/index {root}/vectors --nearest 1 --recall 1 --output {root}/nearest
""".strip().splitlines()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("commands")
    labels = [
        (n, int(n in TOXIC_DOCS), int(n not in LOW_QUALITY_DOCS))
        for n in TOXIC_DOCS | LOW_QUALITY_DOCS | CLEAN_DOCS
    ]
    vectors = [(n, [float(n * n), 1.0]) for n in range(1, 41)]
    inputs = {
        "raw": create_documents_df(
            spark, (TOXIC_DOCS | LOW_QUALITY_DOCS | CLEAN_DOCS | INJECTED_DOCS).items()
        ),
        "labels": table(spark, labels, "doc_id long, toxic int, grade int"),
        "benchmark": table(
            spark, [(1, generate_text(20, 9000))], "item_id long, text string"
        ),
        "vectors": table(spark, vectors, "vec_id long, embedding array<double>"),
    }
    for name, df in inputs.items():
        df.write.parquet(str(root / name))
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for command in CLI_COMMANDS:
        main(
            [arg.format(root=root, tokenizer=tokenizer_path) for arg in command.split()]
        )
    return root


def read_column_by_key(folder: Path, column: str, key: str = "doc_id") -> dict:
    return {row[key]: row[column] for row in pq.read_table(folder).to_pylist()}


def test_all_commands_are_covered():
    assert [command.split()[0] for command in sorted(CLI_COMMANDS)] == sorted(COMMANDS)


def test_filters_retain_only_clean_text(root):
    modified_docs = {
        501: f"{generate_text(60, 501)} ",
        503: f"{generate_text(80, 503)} <EMAIL>",
    }
    assert read_column_by_key(root / "ready", "text") == CLEAN_DOCS | modified_docs


def test_reports_flag_filtered_and_redacted_documents(root):
    scores = read_column_by_key(root / "scores", "score")
    grades = read_column_by_key(root / "grades", "expected_grade")
    assert {doc_id for doc_id, score in scores.items() if score > 0.5} == set(
        TOXIC_DOCS
    )
    assert {doc_id for doc_id, grade in grades.items() if grade < 0.5} == set(
        LOW_QUALITY_DOCS
    )
    assert read_column_by_key(root / "groups", "component_id")[500] == 200
    assert read_column_by_key(root / "leaks", "item_id")[502] == 1
    assert read_column_by_key(root / "spans", "kind") == {503: "email"}


def test_each_training_format_contains_retained_documents(root):
    sequences = read_column_by_key(root / "packed", "pieces", "sequence_id").values()
    segments = [
        segment
        for matrix in load_matrices(root / "matrices")
        for segment in matrix["segments"]
    ]
    assert set(read_column_by_key(root / "shards", "shard")) == RETAINED_DOC_IDS
    assert {
        piece["doc_id"] for pieces in sequences for piece in pieces
    } == RETAINED_DOC_IDS
    assert {segment["doc_id"] for segment in segments if segment} == RETAINED_DOC_IDS


def test_search_returns_nearest_neighbors_from_saved_index(root):
    nearest_neighbors = read_column_by_key(root / "nearest", "vec_id", "query_id")
    assert nearest_neighbors == {1: 2} | {n: n - 1 for n in range(2, 41)}
