"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewake.session import create_literal_df

Row = tuple[int | None, str | None]

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = """
    batch block bucket cell component_id copies copy digest fingerprint found group hash ids
    intervals key label leak_digest leak_id match node outcome own partition passages rank row run
    score shares_id start stays variant weight
""".split()


def generate_text(num_words: int, seed: int) -> str:
    choices = random.Random(seed).choices
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    return " ".join("".join(choices(syllables, k=3)) for _ in range(num_words))


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, generate_text(60, 5)),
    (5, generate_text(60, 5)),
    (6, generate_text(60, 5)),
    (7, f"\n{generate_text(60, 5).upper()}  "),
    (None, generate_text(30, 8)),
    (None, generate_text(60, 5)),
    (None, None),
    (-9, "naïve ΟΔΟΣ İ 東京 🙂 é ́x a\x1cb \x00 <|endoftext|> ^ x^2 it's...  ok"),
    (2**40, generate_text(70_000, 10) + " " + generate_text(60, 5)),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_literal_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(2)


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def read_stored_rows(
    folder: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_other_columns_untouched(result: DataFrame) -> None:
    assert set(count_row_occurrences(result, *CLASHING_COLUMNS)) == {
        tuple(CLASHING_COLUMNS)
    }
