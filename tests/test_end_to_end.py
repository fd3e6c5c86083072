"""Test the pipeline from page to report on small synthetic tables, via the Python API and CLI."""

import pytest

from clareira import AMAZON, Layout, cli
from clareira.jobs import discover_jobs
from clareira.plans.loading import load_and_report, run_load_and_report
from clareira.plans.messaging import csv_to_messages, publish_files
from clareira.plans.scraping import fetch_pages, run_scrape_to_csv, scrape_to_csv
from clareira.plans.series import year_over_year
from clareira.sources.datasets import read_dataset
from clareira.streaming.topic import stream_publish
from tests.helpers import rows_of, write_datasets

COASTS_LAYOUT = Layout("period", ("west", "east"), "total", "coast", "value", "figures")
TABLE = [
    ["Year", "West", "East", "Sum"],
    ["2019", "1.200", "300", "1.500"],
    ["2020*", "800", "", "800"],
    ["2021", "400 ha", "100", "500"],
    ["2022", "300", "100", "400"],
    ["Var. 2021-2022*", "-25%", "0%", "-20%"],
]


def test_custom_layout_page_produces_messages_stored_rows_and_reports(spark, workspace):
    rows_html = "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in TABLE)
    fetches_df = spark.sql(
        "SELECT 1L AS fetch_id, 7L AS source_id, localtimestamp() AS fetched_at, 200 AS status, "
        "encode(:page, 'UTF-8') AS page_bytes",
        {"page": f'<table class="wide figures">{rows_html}</table>'},
    )
    run_scrape_to_csv(fetches_df, workspace, COASTS_LAYOUT)
    files_df = read_dataset(spark, workspace.folder, "csv_files")

    published = rows_of(
        publish_files(files_df, workspace, COASTS_LAYOUT)
        .read()
        .select("msg_key", "msg_value")
    )
    assert len(published) == 10
    assert (
        b"east",
        b"{'period': '2020*', 'coast': 'east', 'value': '', 'total': '800'}",
    ) in published

    table = workspace.store(layout=COASTS_LAYOUT)
    confirmations_df = spark.createDataFrame(
        [(7, "S")], "source_id bigint, answer string"
    )
    report_df = run_load_and_report(
        files_df, confirmations_df, table, workspace, COASTS_LAYOUT
    )
    assert rows_of(report_df.drop("source_id")) == [
        ("period", "2019", 1500, "max"),
        ("period", "2020", 800, "within"),
        ("period", "2021", 500, "within"),
        ("period", "2022", 400, "min"),
        ("state", "east", 500, None),
        ("state", "west", 2700, None),
        ("variation", "east", 0, "no_decrease"),
        ("variation", "total", -20, "decrease"),
        ("variation", "west", -25, "decrease"),
    ]
    assert rows_of(table.read().drop("source_id")) == [
        ("2019", "1200", "300", "1500"),
        ("2021", "400", "100", "500"),
        ("2021-2022", "-25", "0", "-20"),
        ("2022", "300", "100", "400"),
    ]


def test_each_job_reads_upstream_output_from_shared_folder(spark, workspace, tmp_path):
    rows = [
        AMAZON.columns,
        ["2020", *["10"] * 10],
        ["2021", *["5"] * 10],
        ["Var.", "-50%"],
    ]
    rows_html = "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in rows)
    page = f'<table class="{AMAZON.table_class}">{rows_html}</table>'.encode()
    sites_dir = write_datasets(
        tmp_path, {"sites": [(7, "http://tables.invalid/", None, None, None)]}
    )

    folder = workspace.folder
    fetch_pages(spark, sites_dir, folder, lambda url, timeout: (200, None, page))
    scrape_to_csv(spark, folder, folder)
    load_and_report(spark, folder, folder)
    changes_df = year_over_year(spark, folder).filter("measure = 'para'")
    assert rows_of(changes_df.select("year_no", "pct")) == [(2020, None), (2021, -50.0)]


def test_initial_run_loads_nothing_when_all_fetches_fail(spark, workspace, tmp_path):
    sites_dir = write_datasets(
        tmp_path, {"sites": [(7, "http://tables.invalid/", None, None, None)]}
    )
    folder = workspace.folder
    fetch_pages(spark, sites_dir, folder, lambda url, timeout: (503, None, b""))
    for job in (scrape_to_csv, csv_to_messages, load_and_report):
        assert job(spark, folder, folder).isEmpty()
    assert year_over_year(spark, folder).isEmpty()


@pytest.fixture
def land(tmp_path):
    def write_csv(filename, *periods):
        records = [AMAZON.columns, *[[period, *["1"] * 9, "9"] for period in periods]]
        (tmp_path / "csv_files").mkdir(exist_ok=True)
        (tmp_path / "csv_files" / filename).write_text(
            "\n".join(map(",".join, records))
        )
        return str(tmp_path)

    return write_csv


def test_stream_publishes_each_new_file_once(spark, workspace, land):
    stream_publish(spark, land("1_monday.csv", "2020"), workspace)
    published_df = stream_publish(
        spark, land("1_tuesday.csv", "2020", "2021"), workspace
    )
    assert rows_of(published_df.groupBy("source_id", "ano").count()) == [
        (1, "2020", 18),
        (1, "2021", 9),
    ]


def test_initial_load_requires_only_csv_and_purges_on_confirmation(
    spark, land, tmp_path, capsys
):
    def run_cli(*args):
        location_args = [
            "--data",
            data_dir,
            "--out",
            out_dir,
            "--namespace",
            "first_load",
            "--table",
            "areas",
        ]
        cli.run_job(spark, cli.parse_arguments(["run", *args, *location_args]))
        return rows_of(spark.table("first_load.areas").select("source_id", "ano"))

    data_dir = land("table.csv", "2020", "2021,n/d", "Var. 2020-2021")
    out_dir = str(tmp_path / "out")
    assert run_cli("load_and_report") == []
    assert (
        spark.read.parquet(f"{out_dir}/unidentified_files")
        .first()
        .path.endswith("/table.csv")
    )
    assert run_cli("load_and_report", "--source", "0") == [
        (0, "2020"),
        (0, "2020-2021"),
        (0, "2021"),
    ]
    assert f"Outputs are in file:{out_dir}" in capsys.readouterr().out
    assert run_cli("audit_and_purge", "--answer", "s") == [
        (0, "2020"),
        (0, "2020-2021"),
    ]
    with pytest.raises(SystemExit, match="takes no --answer"):
        run_cli("read_csv_fixed", "--answer", "s")


def test_file_with_custom_column_names_is_published_and_printed_in_order(
    spark, tmp_path, capsys
):
    (tmp_path / "csv_files").mkdir()
    newest_first = [TABLE[0], *TABLE[4:0:-1], TABLE[5]]
    (tmp_path / "csv_files" / "7.csv").write_text(
        "\n".join(map(",".join, newest_first))
    )
    location_args = ["--data", str(tmp_path), "--out", str(tmp_path / "out")]
    job_args = [
        "--periods",
        "Year",
        "--totals",
        "Sum",
        "Total",
        "--where",
        "source_id = 7",
    ]
    options = cli.parse_arguments(
        ["run", "publish_and_report_any_layout", *location_args, *job_args]
    )
    for _ in range(2):
        cli.run_job(spark, options)
    lines = capsys.readouterr().out.splitlines()
    printed_rows = [line.replace(" ", "").split("|")[4:8] for line in lines]
    assert printed_rows[3:12] == [
        ["period", "2019", "1500", "max"],
        ["period", "2020", "800", "within"],
        ["period", "2021", "500", "within"],
        ["period", "2022", "400", "min"],
        ["variation", "West", "-25", "decrease"],
        ["variation", "East", "0", "no_decrease"],
        ["variation", "Sum", "-20", "decrease"],
        ["state", "East", "500", "NULL"],
        ["state", "West", "2700", "NULL"],
    ]
    published = rows_of(
        read_dataset(spark, str(tmp_path / "out"), "topic_messages").select("msg_value")
    )
    assert len(published) == 10
    expected_payload = b"{'ano': '2019', 'estado': 'East', 'valor_estado': '300', 'area_total': '1.500'}"
    assert (expected_payload,) in published


def test_list_command_describes_every_job(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        discover_jobs()
    )
