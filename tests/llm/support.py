"""Small test corpora. All texts are synthetic, and the unusual or malformed ones are intentional."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.llm.tables import TABLES
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   Words \n",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ 東京\u3000タワー 😀\u00a0no-break \u0085 next\u2028line",
    "\x00nul \x1c\x1d separators <s> </s> <unk> <0x0A> <|endoftext|> it's\u2581 \u2581marked \u2581",
    "1234567890 ... ,,, \n\n\n\n" + " " * 45 + "end.\n" + " " * 15,
    "x" * 5000,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = "key count word words document score label bucket chunk root lost carried gram rule vector _salt".split()


def random_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows over a few partitions, with extra columns that test name collisions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_colliding_columns(spark.createDataFrame(table).coalesce(3))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(result.toArrow(), pa.table(connection.sql(sql)))
