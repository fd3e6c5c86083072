"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba be di do fu ga ka li lo mi mu na pe ri sa so ti tu va zé".split()

# Null, empty and blank texts, duplicate rows, a duplicate ID with different texts, and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "a repeated row"),
    (9004, "a repeated row"),
    (9005, "one text"),
    (9005, "another text altogether"),
    (None, "no id at all"),
]

# Disable auto-broadcast joins and partition coalescing so small inputs shuffle like large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(num_words))


def documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a 3-partition (``doc_id``, ``text``) DataFrame; extra columns hold their own names."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate_column_function(
    spark: SparkSession, function, texts: list[str | None]
) -> list:
    """Apply a column function to each text and return the results in input order."""
    docs_df = documents(spark, list(enumerate(texts)))
    rows = records(docs_df.select("doc_id", function(docs_df["text"]).alias("result")))
    return [row["result"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
