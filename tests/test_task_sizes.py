"""Tests that per-task data volume stays bounded as the input grows. All rows are synthetic."""

import re
import tracemalloc
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.util import PythonEvalType

from clareira import Workspace, execution
from clareira.functions import html
from clareira.jobs import discover_jobs
from clareira.layout import AMAZON
from clareira.operators import ordered
from clareira.operators import pages as page_steps
from clareira.sources import outbox
from clareira.sources.topics import FolderTopic
from clareira.streaming import partitions
from tests.helpers import assert_same_rows, run_reference_sql, rows_of, write_datasets
from tests.test_plans import get_executed_plan

DAY = datetime(2026, 9, 7)
PAGE_JOBS = [
    "skip_header_rows",
    "page_header_changes",
    "classify_pages",
    "extract_html_table",
    "cell_text",
]
PUBLISHING_JOBS = [
    "daily_chain_to_store",
    "publish_json_messages",
    "publish_messages",
    "staging_to_store",
    "publish_replaced_csv",
    "scrape_and_publish",
    "csv_to_messages",
    "stream_publish",
    "publish_and_report_any_layout",
]
DISTRIBUTED_PAGE_JOBS = {
    "page_header_changes": 199,
    "classify_pages": 200,
    "extract_html_table": 400,
    "cell_text": 2400,
}
BACKLOG_JOBS = [
    "csv_to_messages",
    "stream_publish",
    "publish_and_report_any_layout",
]


def page(rows):
    body = "".join(f"<tr><td>{'</td><td>'.join(cells)}</td></tr>" for cells in rows)
    return f'<table class="{AMAZON.table_class}">{body}</table>'.encode()


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """One 20-row table in every input format, plus a topic log of 200 messages."""
    rows = [[str(year), *"123456789", "45"] for year in range(2000, 2020)]
    table = [AMAZON.columns, *rows]
    datasets = {
        "page_fetches": [
            (1, 7, "http://example.invalid", DAY, 200, None, page(table), None)
        ],
        "csv_files": [(1, 7, DAY, "\n".join(map(",".join, table)))],
        "staged_rows": [
            (7, DAY, row_number, *cells) for row_number, cells in enumerate(rows, 1)
        ],
        "stored_rows": [(7, *cells) for cells in rows],
        "topic_messages": [
            (offset, "dados", 7, DAY, b"para", b"x") for offset in range(200)
        ],
    }
    return write_datasets(tmp_path_factory.mktemp("small"), datasets)


def test_page_batch_is_not_fully_materialized_as_python_lists(spark, monkeypatch):
    def make_table(page_id):
        return (
            [[str(page_id * 100 + i)] * 11 for i in range(20)] if page_id % 7 else None
        )

    pages = pa.array([make_table(n) and page(make_table(n)) for n in range(1_000)])
    parsers, original_udf = [], arrow_udf
    monkeypatch.setattr(
        F, "arrow_udf", lambda t: lambda f: parsers.append(f) or original_udf(t)(f)
    )
    html.extract_table_rows("page", AMAZON.table_class)
    tracemalloc.start()
    try:
        chunks = list(parsers[0](iter([pages])))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pa.chunked_array(chunks).to_pylist() == [make_table(n) for n in range(1_000)]
    assert peak_bytes < pages.nbytes


def make_unclosed_page(rows):
    """Build a table whose rows and cells have no end tags, so each contains all later ones."""
    body = "".join("<tr>" + "".join(f"<td>{cell}" for cell in cells) for cells in rows)
    return f'<table class="{AMAZON.table_class}">{body}</table>'


def test_chunk_size_does_not_grow_with_unclosed_page_count():
    page = make_unclosed_page([["1234"] * 11] * 20)
    table = [
        ["1234" * n for n in range(num_cells, 0, -1)]
        for num_cells in range(220, 0, -11)
    ]
    base_chunks, scaled_chunks = (
        list(
            html.read_tables(
                pa.array([page.encode(), None] * num_pages), AMAZON.table_class
            )
        )
        for num_pages in (4, 40)
    )
    assert pa.chunked_array(scaled_chunks).to_pylist() == [table, None] * 40
    assert (
        max(c.nbytes for c in scaled_chunks)
        == max(c.nbytes for c in base_chunks)
        < 2**21
    )


def read_table_with_peak_memory(page):
    tracemalloc.start()
    try:
        return (
            html.read_table(page, AMAZON.table_class),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_nested_rows_share_cell_strings():
    table, peak_bytes = read_table_with_peak_memory(
        make_unclosed_page([["1234"] * 11] * 60)
    )
    assert table == [
        ["1234" * n for n in range(width, 0, -1)] for width in range(660, 0, -11)
    ]
    assert peak_bytes < sum(len(cell) for row in table for cell in row) / 4


def test_nested_cells_do_not_allocate_separate_text_buffers():
    table, peak_bytes = read_table_with_peak_memory(
        make_unclosed_page([["\n <p>\n </p>\n"] * 999 + ["7"]])
    )
    assert table == [["7"] * 1_000]
    assert peak_bytes < 1_000 * 1_000


@pytest.mark.parametrize("name", PAGE_JOBS)
def test_page_job_uses_arrow_iterator_udf(spark, small, name):
    eval_types = re.findall(
        r"(?m)ArrowEvalPython .*, (\d+)$",
        get_executed_plan(discover_jobs()[name](spark, small)),
    )
    assert eval_types == [str(PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF)]


@pytest.mark.parametrize("name", PUBLISHING_JOBS)
def test_assigns_offsets_without_caching_payloads(
    spark, small, workspace, monkeypatch, name
):
    cached_columns = []
    topics = []
    publish = FolderTopic.publish

    def spy_cached(df, **options):
        cached_columns.append(df.columns)
        return execution.cached(df, **options)

    monkeypatch.setattr(ordered, "cached", spy_cached)
    monkeypatch.setattr(
        FolderTopic, "publish", lambda t, *a: topics.append(t) or publish(t, *a)
    )
    discover_jobs()[name](spark, small, workspace)
    assert len(cached_columns) == 1 and "msg_value" not in cached_columns[0]
    assert sorted(rows_of(topics[0].log().select("msg_offset"))) == [
        (n,) for n in range(180)
    ]


@pytest.fixture
def few_rows_per_task(spark):
    session = spark.newSession()
    session.conf.set("spark.clareira.task.rows", 5)
    return session


def test_copy_tasks_scale_with_log_size(
    few_rows_per_task, small, tmp_path, monkeypatch
):
    session, partition_counts = few_rows_per_task, []
    session.conf.set(ordered.BLOCK_ROWS_SETTING, 2)

    def spy_cached(df, **options):
        partition_counts.append(df.rdd.getNumPartitions())
        return execution.cached(df, **options)

    monkeypatch.setattr(partitions, "cached", spy_cached)
    assignments_df = partitions.repartition_topic(
        session, small, Workspace(session, tmp_path)
    )
    assert_same_rows(
        rows_of(assignments_df), run_reference_sql("repartition_topic", small).rows
    )
    assert partition_counts[0] >= 40
    assert len(list(tmp_path.glob("tables/topic_dados_by_key/*/*/*/*.parquet"))) > 20


def test_sort_tasks_scale_with_table_size(few_rows_per_task, small, tmp_path):
    unpivoted_df = discover_jobs()["unpivot_states"](
        few_rows_per_task, small, str(tmp_path)
    )
    assert_same_rows(
        rows_of(unpivoted_df), run_reference_sql("unpivot_states", small).rows
    )
    assert len(list(Path(tmp_path, "long_rows", "estado=acre").glob("*.parquet"))) > 10


@pytest.fixture(scope="module")
def many(tmp_path_factory):
    """200 single-row tables as pages, CSV files and staged rows. Each page has a unique header."""
    rows = {n: [str(1800 + n), *"123456789", "45"] for n in range(200)}
    header = ",".join(AMAZON.columns)
    datasets = {
        "page_fetches": [
            (
                n,
                7,
                "http://example.invalid",
                DAY,
                200,
                None,
                page([[str(n)], cells]),
                None,
            )
            for n, cells in rows.items()
        ],
        "csv_files": [
            (n, n, DAY, f"{header}\n{','.join(cells)}") for n, cells in rows.items()
        ],
        "staged_rows": [(7, DAY, n, *cells) for n, cells in rows.items()],
    }
    return write_datasets(tmp_path_factory.mktemp("many"), datasets)


@pytest.fixture
def five_tables_per_task(spark):
    session = spark.newSession()
    session.conf.set("spark.clareira.task.rows", 1_250)
    return session


def rows_per_task(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(("name", "rows"), DISTRIBUTED_PAGE_JOBS.items())
def test_parse_tasks_scale_with_page_count(
    five_tables_per_task, many, monkeypatch, name, rows
):
    input_dfs, parse = [], page_steps.parse_pages
    monkeypatch.setattr(
        page_steps, "parse_pages", lambda df: input_dfs.append(df) or parse(df)
    )
    assert len(rows_of(discover_jobs()[name](five_tables_per_task, many))) == rows
    assert rows_per_task(input_dfs[0]) == [5] * 40


def offsets_per_task(output_dir):
    """Return the offsets published by each task, given that each task writes one file."""
    files = output_dir.glob("topics/*/*/first_offset=*/*.parquet")
    return sorted(pq.read_table(file)["msg_offset"].to_pylist() for file in files)


def test_publish_tasks_scale_with_staged_row_count(spark, many, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.clareira.task.rows", 45)
    stored_df = discover_jobs()["staging_to_store"](session, many, str(tmp_path))
    assert_same_rows(
        rows_of(stored_df), run_reference_sql("staging_to_store", many).rows
    )
    task_offsets = offsets_per_task(tmp_path)
    assert sum(task_offsets, []) == list(range(1_800))
    assert max(map(len, task_offsets)) <= 3 * 45


@pytest.mark.parametrize("name", BACKLOG_JOBS)
def test_publish_scales_with_file_count_and_keeps_order(
    five_tables_per_task, many, tmp_path, name
):
    discover_jobs()[name](five_tables_per_task, many, str(tmp_path))
    task_offsets = offsets_per_task(tmp_path)
    assert sum(task_offsets, []) == list(range(1_800))
    assert max(map(len, task_offsets)) <= 2 * 45
    df = five_tables_per_task.read.parquet(
        str(tmp_path / "topics"), recursiveFileLookup=True
    )
    assert dict(rows_of(df.select("msg_offset", "file_id"))) == {
        n: n // 9 for n in range(1_800)
    }


def test_publish_tasks_scale_with_file_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.clareira.task.rows", 10_000)
    text = "\n".join([",".join(AMAZON.columns), *[",".join(["1234567"] * 11)] * 500])
    data = write_datasets(
        tmp_path / "in", {"csv_files": [(n, n, DAY, text) for n in range(80)]}
    )
    discover_jobs()["stream_publish"](session, data, str(tmp_path / "out"))
    task_offsets = offsets_per_task(tmp_path / "out")
    assert sum(task_offsets, []) == list(range(80 * 500 * 9))
    assert max(map(len, task_offsets)) <= 10_000


def test_interrupted_backlog_resumes_with_same_parallelism(
    five_tables_per_task, many, tmp_path, monkeypatch
):
    session = five_tables_per_task
    job = discover_jobs()["stream_publish"]
    task_sizes = []
    shuffle_partitions = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    publish = FolderTopic.publish
    unsent = FolderTopic.unsent

    def publish_half_then_fail(topic, files_df, render):
        publish(topic, files_df.filter("file_id < 100"), render)
        raise RuntimeError("stopped halfway")

    def spy_cached(df, **options):
        task_sizes.append(rows_per_task(df))
        return execution.cached(df, **options)

    def spy_unsent(topic, messages_df):
        unsent_df = unsent(topic, messages_df)
        shuffle_partitions.extend(
            re.findall(
                r"hashpartitioning\(.*msg_key.*, (\d+)\)", get_executed_plan(unsent_df)
            )
        )
        return unsent_df

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="halfway"
    ):
        patch.setattr(FolderTopic, "publish", publish_half_then_fail)
        job(session, many, str(tmp_path))
    monkeypatch.setattr(outbox, "cached", spy_cached)
    monkeypatch.setattr(FolderTopic, "unsent", spy_unsent)
    published_df = job(session, many, str(tmp_path))
    assert sorted(rows_of(published_df.select("file_id"))) == [
        (n // 9,) for n in range(1_800)
    ]
    assert sum(offsets_per_task(tmp_path), []) == list(range(1_800))
    assert max(task_sizes[0]) <= 2 * 45
    assert shuffle_partitions == ["40", "40"]


def test_report_tasks_scale_with_file_count(five_tables_per_task, many, tmp_path):
    job = discover_jobs()["publish_and_report_any_layout"]
    report_df = job(five_tables_per_task, many, str(tmp_path))
    expected_keys = [
        (file_id, line_no) for file_id in range(200) for line_no in range(1, 20)
    ]
    assert sorted(rows_of(report_df.select("file_id", "line_no"))) == expected_keys
    parts = [pq.read_table(path) for path in tmp_path.glob("file_reports/*.parquet")]
    assert max(len(part["file_id"].unique()) for part in parts) <= 3 * 5
