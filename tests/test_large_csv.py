"""Tests for reading CSV in splits and writing part files. The malformed inputs are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, lit, nullif, raise_error

from clareira.plans import files
from clareira.sources import csv_splits
from clareira.sources.csv_exports import (
    latest_export_path,
    export_csv,
    read_parts,
    write_csv,
)
from tests import awkward
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """Write all edge-case files, plus files of random quotes and newlines to test split boundaries."""
    rng = random.Random(3)
    landing_dir = tmp_path_factory.mktemp("landed") / "csv_files"
    texts = list(
        dict.fromkeys(
            text[:900] for *_, text in awkward.generate_datasets()["csv_files"]
        )
    )
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r1", "1", "é"]
    texts += ["para,ano\n" + "".join(rng.choices(tokens, k=700)) for _ in range(4)]
    texts += [
        "\n" * 300 + '"a\n",ano\n1,"' + "2\r\n" * 200,
        "ano\n" + "7" * 500 + '\n"open',
    ]
    landing_dir.mkdir()
    for source, text in enumerate(texts):
        (landing_dir / f"{source}.csv").write_bytes(text.removesuffix("\r").encode())
    return str(landing_dir.parent)


@pytest.mark.parametrize("read", [files.read_csv_fixed, files.read_csv_by_header])
def test_split_reads_match_whole_file_reads(spark, landed, read):
    split_df = read(spark.newSession(), landed, split_bytes=160)
    assert rows_of(split_df) == rows_of(read(spark, landed))


def test_large_file_is_scanned_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "csv_files").mkdir()
    body = "".join(f'"{row_no}\n",{row_no}\r\n' for row_no in range(1, 5_001))
    (tmp_path / "csv_files" / "7.csv").write_bytes(f"para,ano\r\n{body}".encode())
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup("large file", "")
    records_df = files.read_csv_by_header(
        spark.newSession(), str(tmp_path), split_bytes=4_096
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("large file"))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        == 17
    )
    expected = [(row_no, str(row_no), f"{row_no}\n") for row_no in range(1, 5_001)]
    assert sorted(rows_of(records_df.select("row_no", "ano", "para"))) == expected


def to_csv_text(*rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def read_part_files(path):
    return [part.read_bytes().decode() for part in sorted(Path(path).glob("*.csv"))]


@pytest.mark.parametrize("parts", [1, 12])
def test_part_files_are_globally_sorted_and_match_python_csv_writer(
    spark, tmp_path, parts
):
    cells = [*awkward.EDGE_CASE_CELLS, "a\r\nb", "a\rb", '"', "\x00"]
    rows = [
        (min(n // 100, 1) * (n - 200), n, cells[n % len(cells)]) for n in range(300)
    ]
    df = spark.createDataFrame(rows[::-1], "source bigint, place int, `a,b` string")
    write_csv(df, path := str(tmp_path / "export"), ["source", "place"], parts)
    header = to_csv_text(df.columns)
    part_texts = read_part_files(path)
    assert len(part_texts) == parts and all(
        part.startswith(header) for part in part_texts
    )
    assert "".join(part.removeprefix(header) for part in part_texts) == to_csv_text(
        *sorted(rows)
    )
    expected = [
        (row_no, to_csv_text(row)[:-2]) for row_no, row in enumerate(sorted(rows), 1)
    ]
    assert sorted(rows_of(read_parts(spark, path))) == expected


def test_rerun_replaces_export_only_on_success(spark, tmp_path):
    def read_latest_export():
        return read_part_files(
            latest_export_path(spark, str(tmp_path)).removeprefix("file:")
        )

    export_csv(spark.range(100), str(tmp_path), ["id"], parts=4)
    with pytest.raises(Exception, match="lost"):
        export_csv(
            spark.range(5).select(raise_error("lost").cast("int")), str(tmp_path)
        )
    assert len(read_latest_export()) == 4
    export_csv(spark.range(0), str(tmp_path), ["id"])
    assert read_latest_export() == ["id\r\n"]
    path = export_csv(
        spark.range(2).select(nullif("id", lit(0)).alias("id")), str(tmp_path)
    )
    assert "".join(read_latest_export()).replace("id\r\n", "") == '""\r\n1\r\n'
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), path)


def test_each_task_sorts_lines_from_only_one_split(spark, tmp_path, monkeypatch):
    (tmp_path / "csv_files").mkdir()
    body = "".join(f"{number},{number}\n" for number in range(1_000, 3_000))
    (tmp_path / "csv_files" / "7.csv").write_text(f"ano,acre\n{body}")
    splits_per_task = []
    original_materialize = csv_splits.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "line" in df.columns:
            split_counts_df = materialized_df.groupBy("_metadata.file_name").agg(
                count_distinct("split")
            )
            splits_per_task.extend(
                num_splits for _, num_splits in split_counts_df.collect()
            )
        return materialized_df

    monkeypatch.setattr(csv_splits, "materialize", materialize_spy)
    records_df = files.read_csv_fixed(
        spark.newSession(), str(tmp_path), split_bytes=501
    )
    assert dict(rows_of(records_df.select("row_no", "ano"))) == {
        row_no: str(999 + row_no) for row_no in range(1, 2_001)
    }
    assert splits_per_task == [1] * 40


def test_part_file_count_scales_with_row_count(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "parts")
    session.conf.set("spark.clareira.task.rows", 5)
    write_csv(session.range(200), path, ["id"])
    parts = [part.read_text().split()[1:] for part in sorted(Path(path).glob("*.csv"))]
    assert sum(parts, []) == [str(number) for number in range(200)]
    assert max(map(len, parts)) <= 2 * 5
