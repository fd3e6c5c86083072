"""Tests for ingesting scraped, manually added and overwritten landing files, using synthetic data."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from clareira.plans.scraping import scrape_to_csv
from clareira.session import temporary_settings
from clareira.sources.csv_folders import (
    list_landing_folder,
    filter_listed_files,
    read_landing_folder,
)
from clareira.sources.source_files import file_name
from clareira.streaming.landing import TRUST_TIMES_SETTING
from clareira.streaming.topic import stream_publish
from clareira.streaming.versions import publish_replaced_csv
from tests.helpers import FailingWorkspace, rows_of, write_datasets
from tests.test_second_runs import MONDAY, make_fetch, read_published_messages


def table(value):
    return f"ano,para,area_total\r\n2020,{value},9\r\n"


def write_landing_file(path, text, later=0):
    """Write a file with a fixed old mtime, as some copy tools do, offset by ``later`` seconds."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (10**9, 10**9 + later))


def read_published_values(workspace):
    messages = (
        read_published_messages(workspace)
        .filter("msg_key = 'para'")
        .orderBy("msg_offset")
        .collect()
    )
    return [message.msg_value.split(b"'")[11].decode() for message in messages]


def test_scraped_manual_and_overwritten_files_are_published_exactly_once(
    spark, workspace, tmp_path
):
    def scrape(fetch_no, value):
        fetches = {"page_fetches": [make_fetch(fetch_no, fetch_no, {"2020": value})]}
        scrape_to_csv(
            spark, write_datasets(tmp_path / "data", fetches, fetch_no), workspace
        )

    def publish():
        stream_publish(spark, workspace.folder, workspace)
        return read_published_values(workspace)

    landing_dir = tmp_path / "out" / "csv_files"
    scrape(1, "1")
    scrape(2, "2")
    write_landing_file(landing_dir / "8.csv", table("a"))
    assert publish() == ["a", "1", "2"]
    write_landing_file(landing_dir / "8.csv", table("b"))
    write_landing_file(landing_dir / file_name(7), table("3"))
    assert publish() == publish() == ["a", "1", "2", "b", "3"]


def test_versions_are_published_exactly_once_when_overwritten_before_recovery(
    spark, workspace, tmp_path
):
    def overwrite_and_publish(text, target_workspace=workspace):
        write_landing_file(tmp_path / "csv_files" / "7.csv", text)
        return publish_replaced_csv(spark, str(tmp_path), target_workspace)

    overwrite_and_publish(table("a"))
    failing_workspace = FailingWorkspace(spark, workspace.folder)
    failing_workspace.failing_write = 5
    with pytest.raises(StreamingQueryException, match="made up"):
        overwrite_and_publish(table("b"), failing_workspace)  # Fails after publishing.
    assert read_published_values(workspace) == ["a", "b"]
    overwrite_and_publish("year,para\r\n2020,5")
    versions_df = (
        overwrite_and_publish(table("a"))
        .orderBy("msg_offset")
        .select("version_no", "valor_estado")
    )
    assert versions_df.collect() == [(1, "a"), (2, "b"), (4, "a")]
    unsendable_df = spark.table(f"{workspace.namespace}.unsendable_versions")
    assert rows_of(unsendable_df.select("source_id", "version_no")) == [(7, 3)]


def test_late_arriving_overwrite_is_recorded_but_not_published(
    spark, workspace, tmp_path
):
    for part, batch in enumerate([{5: "new"}, {4: "old", 6: "new"}]):
        files = [(file_id, 7, MONDAY, table(value)) for file_id, value in batch.items()]
        data_dir = write_datasets(tmp_path / "data", {"csv_files": files}, part)
        publish_replaced_csv(spark, data_dir, workspace)
    assert read_published_values(workspace) == ["new"]
    superseded_df = spark.table(f"{workspace.namespace}.overtaken_files")
    assert rows_of(superseded_df.select("file_id")) == [(4,)]


def test_trusting_mtimes_skips_files_with_unchanged_mtime(spark, workspace, tmp_path):
    def publish(trust_mtimes):
        with temporary_settings(spark, {TRUST_TIMES_SETTING: trust_mtimes}):
            stream_publish(spark, str(tmp_path), workspace)
        return sorted(read_published_values(workspace))

    for source, value in enumerate("abc"):
        write_landing_file(tmp_path / "csv_files" / f"{source}.csv", table(value))
    assert publish("true") == publish("true") == list("abc")
    write_landing_file(tmp_path / "csv_files" / "0.csv", table("a"), later=5)
    write_landing_file(tmp_path / "csv_files" / "1.csv", table("d"), later=-5)
    write_landing_file(tmp_path / "csv_files" / "new day" / "1.csv", table("e"))
    write_landing_file(tmp_path / "csv_files" / "2.csv", table("f"))
    assert publish("true") == list("abcde")
    assert publish("false") == list("abcdef")


def test_unlisted_files_are_not_opened(spark, tmp_path):
    for source in range(20):
        write_landing_file(tmp_path / f"{source}.csv", table(source))
        if source != 7:
            # Write a deliberately invalid checksum so that reading the file fails.
            (tmp_path / f".{source}.csv.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    files_df = read_landing_folder(spark, str(tmp_path))
    listing_df = list_landing_folder(spark, str(tmp_path)).filter("source_id = 7")
    assert rows_of(filter_listed_files(files_df, listing_df).select("csv_text")) == [
        (table(7),)
    ]
    with pytest.raises(Exception, match="Checksum"):
        files_df.collect()


def test_missing_landing_folder_raises_file_not_found(spark, workspace, tmp_path):
    with pytest.raises(FileNotFoundError, match="csv_files"):
        stream_publish(spark, str(tmp_path), workspace)
