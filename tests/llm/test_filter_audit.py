"""Compare the filter audit with a full run of each filter order. All texts are synthetic."""

from importlib.resources import files
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, substring

from clareira.execution import materialize
from clareira.llm import filter_audit
from clareira.llm.filter_audit import audit_filters
from clareira.llm.queries import filter_interactions
from tests.llm.helpers import EDGE_CASE_ROWS, get_executed_plan, records

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def assert_equals_sql(actual_df, docs, labels):
    query = files("clareira.llm").joinpath("sql/filter_interactions.sql").read_text()
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.register("labels", labels)
        cursor = connection.execute(query)
        assert actual_df.columns == [column[0] for column in cursor.description]
        assert sorted(tuple(row.values()) for row in records(actual_df)) == sorted(
            cursor.fetchall()
        )


def generate_boundary_texts():
    """Yield texts on either side of each filter threshold, in all combinations."""
    for n_words, n_distinct, n_uppercase, char in product(
        (199, 200), (99, 100), (0, 20, 21), ("é", "#")
    ):
        words = "\t".join(f"w{i % n_distinct:02d}" for i in range(n_words - 1))
        yield f"{words[:-3]}{'W' * n_uppercase}{char} {words[:3]}".replace(
            "w01", "w00"
        ).ljust(1_000)
    yield "word " * 300_000


@pytest.fixture
def odd_tables(draw):
    texts = [
        *generate_boundary_texts(),
        *["a crowd of copies"] * 20,
        *list(generate_boundary_texts())[::3],
        None,
    ]
    rows = [
        *enumerate(texts, -3),
        *EDGE_CASE_ROWS,
        (None, "a crowd of copies"),
        (None, "no id at all"),
    ]
    docs = [(*row, draw.choice(["web", "web", "Web", "", None])) for row in rows]
    labels = [
        (doc_id, draw.choice([0, 1, None]), draw.choice([0, 1, 2]))
        for doc_id, _ in rows[5:]
    ]
    return table(docs, DOCUMENTS_SCHEMA), table(
        [*labels, *labels[::4], (77_777, 1, 1)], LABELS_SCHEMA
    )


def test_all_filter_orders_match_reference_sql_on_edge_cases(spark, odd_tables):
    docs_df, labels_df = map(spark.createDataFrame, odd_tables)
    conflicting_columns = {
        name: lit(name) for name in ("part", "hash", "salt", "failed", "rows", "good")
    }
    audit_df = audit_filters(
        docs_df.repartition(3).withColumns(conflicting_columns),
        labels_df.withColumns(conflicting_columns),
    )
    assert_equals_sql(audit_df, *odd_tables)
    first_steps_df = (
        audit_df.filter("step = 1")
        .groupBy(substring("filter_order", 1, 1))
        .sum("removed")
    )
    assert all(removed for _, removed in first_steps_df.collect())


def test_hash_collisions_are_not_treated_as_duplicates(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(
        filter_audit, "_hash_of", lambda text: length(text).cast("bigint")
    )
    assert_equals_sql(
        audit_filters(*map(spark.createDataFrame, odd_tables)), *odd_tables
    )


def test_empty_tables(spark, odd_tables):
    empty_docs = table([], DOCUMENTS_SCHEMA)
    empty_labels = table([], LABELS_SCHEMA)
    for tables in [(empty_docs, odd_tables[1]), (odd_tables[0], empty_labels)]:
        assert_equals_sql(audit_filters(*map(spark.createDataFrame, tables)), *tables)


def test_skewed_duplicates_are_detected_with_salted_semi_join(spark):
    constants = {"text": lit("again"), "hash": lit(1), "part": lit("")}
    texts_df = spark.range(3_000).toDF("doc_id").withColumns(constants)
    duplicates_df = filter_audit._find_exact_duplicates(texts_df, texts_df, materialize)
    assert duplicates_df.agg(count("*"), F.min("doc_id")).first() == (2_999, 1)
    (join_line,) = [
        line for line in get_executed_plan(duplicates_df).splitlines() if "Join" in line
    ]
    assert all(term in join_line for term in ("LeftSemi", "hash", "text", "salt"))


def test_audit_supports_custom_filters_and_grouping(spark):
    rows = [(1, "a", "pt"), (2, "a", "en"), (3, "long", None), (4, "long", "en")]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels_df = spark.createDataFrame(table([(2, 1, 0)], LABELS_SCHEMA))
    audit_df = audit_filters(
        docs_df, labels_df, {"L": col("lang") != "pt"}, "X", lit("all")
    )
    assert sorted(map(tuple, audit_df.drop("part").collect())) == [
        ("LX", 1, 2, 2, 0, 0, 1, 0, 2),
        ("LX", 2, 2, 0, 2, 0, 0, 0, 2),
        ("XL", 1, 2, 2, 0, 0, 1, 0, 2),
        ("XL", 2, 2, 0, 2, 0, 0, 0, 2),
    ]
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(docs_df, labels_df, {"E": lit(True)})


def test_report_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    tables = (
        pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    assert_equals_sql(filter_interactions(spark, sample_dir), *tables)
