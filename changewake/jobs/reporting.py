"""Jobs that publish standard reports, quarantined records and staging data quality results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.functions.ids import OP_CODES
from changewake.operators import quality, reports
from changewake.operators.ingest import open_records, get_rejected_records
from changewake.sinks.folders import publish, publish_version
from changewake.sources.warehouse import register_warehouse_view

STANDARD_REPORTS = {
    "op_counts_sorted": reports.op_counts_sorted,
    "high_value_orders": reports.high_value_orders,
    "latest_state_limit": reports.latest_state_limit,
    "avg_load_latency": reports.avg_load_latency,
    "warehouse_totals": reports.warehouse_totals,
}


def run_reports(spark: SparkSession, warehouse: str, folder: str) -> DataFrame:
    """Write the standard reports in full and return a single-row summary of the output.

    Publishing is atomic: if any report fails, its error is raised and none is published.
    """
    table = register_warehouse_view(spark, warehouse)
    results = {name: report(table) for name, report in STANDARD_REPORTS.items()}

    def write_reports(path: str) -> None:
        for name, result in results.items():
            result.write.parquet(f"{path}/{name}")

    path = publish_version(spark, folder, write_reports)
    return _build_summary(
        {
            name: spark.read.schema(result.schema).parquet(f"{path}/{name}")
            for name, result in results.items()
        }
    )


def _build_summary(report_dfs: dict[str, DataFrame]) -> DataFrame:
    op_counts = [
        F.coalesce(F.sum(F.when(F.col("op") == code, F.col("count"))), F.lit(0)).alias(
            f"{name}s"
        )
        for name, code in OP_CODES.items()
    ]
    summaries = [
        report_dfs["op_counts_sorted"].agg(*op_counts),
        report_dfs["high_value_orders"].agg(F.count("*").alias("high_value_rows")),
        report_dfs["latest_state_limit"].agg(F.count("*").alias("latest_state_rows")),
        report_dfs["avg_load_latency"],
        report_dfs["warehouse_totals"],
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def quarantine_rejected(records: DataFrame, folder: str) -> DataFrame:
    """Write records that fail validation, byte for byte, along with the rejection reason."""
    return publish(get_rejected_records(open_records(records)), folder)


def check_stage(staged: DataFrame, folder: str) -> DataFrame:
    """Write staged rows that fail a quality check, and return failure counts per day and check."""
    return quality.summarize_expectations(
        staged, publish(quality.find_failing_staged_rows(staged), folder)
    )
