"""Run the CLI commands sequentially against shared directories, as an operator would."""

import json
import re
from pathlib import Path

import pytest

from changewake.cli import build_parser, main
from changewake.commands import COMMANDS
from changewake.plans.catalog import QUERIES, equivalent_sql
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("spark")

CLI_COMMANDS = """
publish {feed} {root}/masked {root}/masking --secret-file {root}/secret --partitions 2
stage {root}/masked {root}/stage2 {root}/staging2 --threshold 5 --by-arrival --payload
stage-and-quarantine {topic} {root}/stage5 {root}/rejected {root}/staging5
import {data}/orders_analytics.parquet {root}/warehouse2
load {root}/stage2 {root}/warehouse2 {root}/loading2 --by-arrival --payload
find-order {root}/warehouse2 some-order --secret-file {root}/secret
report {warehouse} {root}/reports
live current-orders {topic} {root}/current
show-live current-orders {root}/current
measure-latency {topic} {stage} {root}/latency
enrich {stage} {data}/order_documents.parquet {root}/enriched
deduplicate {stage} {root}/deduplicated
catch-up {topic} {root}/stage3 {root}/staging3 {root}/log 1
quarantine {topic} {root}/quarantine
check-stage {stage} {root}/failing
repair {topic} {root}/repaired {root}/hopeless
resume {topic} {root}/commits nightly {root}/stage4
widen {topic} {warehouse}
resync {warehouse} {data}/order_documents.parquet 2024-03-06
bootstrap-replica {data}/order_documents.parquet {root}/replica 2024-03-06
merge-replica {feed} {root}/replica 2024-03-06
summarize {warehouse} {root}/summary
archive-topic {topic} {root}/archive
compact-stage {stage} {root}/compacted
compact-warehouse {warehouse} 2024-03-05 2024-03-06
tier {warehouse} {root}/hot {root}/warm {root}/cold --today 2024-03-15
purge {warehouse} 2024-03-30T12:00+01:00 {root}/purged
export {warehouse} {root}/export
export-changes {warehouse} {root}/changes
train-risk {topic} {root}/model 2024-03-10
score-risk {topic} {root}/model 2024-03-10
""".strip().splitlines()


@pytest.fixture(scope="module")
def places(spark, odd_dataset, tmp_path_factory) -> dict[str, str]:
    root = tmp_path_factory.mktemp("cli")
    pipeline_paths = {
        name: str(root / name) for name in ("feed", "topic", "stage", "warehouse")
    }
    spark.read.parquet(f"{odd_dataset}/change_feed.parquet").write.parquet(
        pipeline_paths["feed"]
    )
    # Dummy secret for testing only.
    (root / "secret").write_text("not-a-real-secret\n")
    main(["replicate", *pipeline_paths.values(), str(root / "checkpoints")])
    return pipeline_paths | {"root": str(root), "data": odd_dataset}


def test_replicate_then_query_by_sql(spark, places, tmp_path):
    expected = run_sql(places["data"], equivalent_sql("end_to_end_replication"))
    statement = f"SELECT {', '.join(expected.column_names)} FROM orders_analytics"
    main(["sql", places["warehouse"], statement, "--output", str(tmp_path / "result")])
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)


def test_named_query_reads_live_warehouse_via_location_override(
    places, tmp_path, capsys
):
    (tmp_path / "locations.json").write_text(
        json.dumps({"orders_analytics": places["warehouse"]})
    )
    main(
        [
            "query",
            "orders_as_of",
            str(tmp_path),
            "--moments",
            "2024-03-05",
            "2024-03-07",
        ]
    )
    assert "|2024-03-07 00:00:00|" in capsys.readouterr().out


@pytest.mark.parametrize("line", CLI_COMMANDS, ids=lambda line: line.split()[0])
def test_command_runs(places, line):
    main([arg.format(**places) for arg in line.split()])


def test_docs_list_every_command_and_query():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text() for name in ("README.md", "docs/queries.md")
    )
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)


def test_every_command_is_covered_and_prints_help(capsys):
    assert {line.split()[0] for line in CLI_COMMANDS} | {"replicate", "sql"} == set(
        COMMANDS
    )
    parser = build_parser()
    for args in [
        [],
        *([name] for name in COMMANDS),
        *(["query", name] for name in QUERIES),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: changewake" in capsys.readouterr().out
