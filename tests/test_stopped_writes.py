"""Tests for partial writes, using simulated failures after some tasks have completed."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clareira.plans.messaging import file_outbox
from clareira.streaming.topic import stream_publish
from tests.helpers import rows_of
from tests.test_landing import read_published_values, write_landing_file, table
from tests.test_second_runs import read_published_messages

NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


@pytest.fixture
def stop_write(monkeypatch):
    """Return a function that makes the next write under a named folder fail after its first row."""
    original_write = DataFrameWriter.parquet

    def inject_failure(folder_name):
        def write_partial(writer, path, **options):
            if folder_name not in Path(path).parts:
                return original_write(writer, path, **options)
            monkeypatch.undo()
            original_write(
                writer._df.limit(1).write.options(**NO_SUCCESS_MARKER_OPTIONS),
                path,
                **options,
            )
            raise RuntimeError("a crash made up for the test")

        monkeypatch.setattr(DataFrameWriter, "parquet", write_partial)

    return inject_failure


@pytest.mark.parametrize("stopped", ["landed_versions", "topics"])
def test_partial_write_is_never_visible_to_readers(
    spark, workspace, tmp_path, stop_write, stopped
):
    for source in (1, 2, 3):
        write_landing_file(tmp_path / "csv_files" / f"{source}.csv", table(source))
    stop_write(stopped)
    with pytest.raises(Exception, match="made up"):
        stream_publish(spark, str(tmp_path), workspace)
    assert file_outbox(workspace, "stream_publish").topic.log().isEmpty()
    stream_publish(spark, str(tmp_path), workspace)
    assert sorted(read_published_values(workspace)) == ["1", "2", "3"]
    assert rows_of(read_published_messages(workspace).select("msg_offset")) == [
        (0,),
        (1,),
        (2,),
    ]
