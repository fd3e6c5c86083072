"""Read and write one CSV file per source directly on the executors.

Spark's file writer commits and lists its output folders sequentially from a single machine,
which is too slow with a folder per source. Here each task commits its own files.
"""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    isnotnull,
    lit,
    transform,
    when,
)

from clareira.execution import materialize, default_partition_count
from clareira.functions.csv_text import LINE_END, render_header, render_record
from clareira.layout import SOURCE_KEY
from clareira.sources.folders import absolute_path, make_folder

# Pickle these helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_FOLDER = 10_000
_FILES_PER_BATCH = 256


def file_name(source_id: int, version: int | None = None) -> str:
    """Return the relative path of a source's file, sharded into subfolders to keep listings short."""
    return f"{source_id // _FILES_PER_FOLDER}/{source_id}{'' if version is None else f'_{version}'}.csv"


def connect(folder: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop URI to an Arrow filesystem and a path within it."""
    scheme, host, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", folder).groups("")
    return FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}{quote(path)}")


def write_file_atomically(fs: FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file, then rename it so readers never see a partial file."""
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**16) as file:
        for chunk in chunks:
            file.write(chunk)
    fs.move(temp_path, path)


def write_csv_tables(
    tables_df: DataFrame,
    rows_col: Column,
    columns: Sequence[str],
    folders: Mapping[str, str | None],
) -> None:
    """Write each table in ``tables_df`` as a CSV file in each of ``folders``.

    ``rows_col`` holds a table's rows as arrays of cells. ``folders`` maps each folder to the column
    that versions a source's files there, or to None to overwrite a single file per source.
    """
    spark = tables_df.sparkSession
    folders = {
        absolute_path(spark, folder): version_col
        for folder, version_col in folders.items()
    }
    for folder in folders:
        make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = [
            (*connect(folder), version_col) for folder, version_col in folders.items()
        ]
        for batch in batches:
            for table in batch.to_pylist():
                for fs, root, version_col in targets:
                    relative_path = file_name(table[SOURCE_KEY], table.get(version_col))
                    write_file_atomically(
                        fs, f"{root}/{relative_path}", [table["content"]]
                    )
            yield batch.select([SOURCE_KEY])

    def render_line(cells: Column) -> Column:
        record = render_record([get(cells, index) for index in range(len(columns))])
        return concat(record, lit(LINE_END))

    csv_text = concat(
        lit(render_header(columns)), array_join(transform(rows_col, render_line), "")
    )
    version_cols = [name for name in folders.values() if name]
    repartitioned_df = tables_df.repartition(
        default_partition_count(spark), SOURCE_KEY, *version_cols
    )
    contents_df = repartitioned_df.select(
        SOURCE_KEY, *version_cols, csv_text.cast("binary").alias("content")
    )
    contents_df.mapInArrow(write_partition, f"{SOURCE_KEY} bigint").write.format(
        "noop"
    ).mode("append").save()


def _split_batches_by_source(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(source_id, lines)`` for each source in each batch. Input must be sorted by source."""
    for batch in batches:
        runs = pc.run_end_encode(batch[SOURCE_KEY])
        ends = runs.run_ends.to_pylist()
        for source_id, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield source_id, batch["line"][start:end].drop_null()


def write_source_files(
    df: DataFrame, folder: str, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Write one UTF-8 CSV file per source, sorted by ``order_col``, and return ``records`` counts.

    Only the files of the sources in ``df`` are overwritten, and task retries are idempotent.
    A row with a null ``order_col`` is a placeholder for a header-only table.
    """
    spark = df.sparkSession
    folder, header = absolute_path(spark, folder), render_header(columns).encode()
    make_folder(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, root = connect(folder)
        for source_id, source_batches in groupby(
            _split_batches_by_source(batches), itemgetter(0)
        ):
            file_stats = {SOURCE_KEY: source_id, "records": 0}

            def iter_chunks() -> Iterator[bytes]:
                yield header
                for _, lines in source_batches:
                    file_stats["records"] += len(lines)
                    list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
                    yield pc.binary_join(list_array, b"")[0].as_py()

            write_file_atomically(fs, f"{root}/{file_name(source_id)}", iter_chunks())
            yield file_stats

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stats_batch in batched(write_files(batches), _FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(stats_batch))

    line = when(isnotnull(order_col), concat(render_record(columns), lit(LINE_END)))
    sorted_df = (
        df.select(SOURCE_KEY, order_col, line.cast("binary").alias("line"))
        .repartition(default_partition_count(spark), SOURCE_KEY)
        .sortWithinPartitions(SOURCE_KEY, order_col)
        .drop(order_col)
    )
    return materialize(
        sorted_df.mapInArrow(write_partition, f"{SOURCE_KEY} bigint, records bigint")
    )


def read_source_files(
    sources_df: DataFrame, folder: str, version_col: str | None = None
) -> DataFrame:
    """Add a ``csv_text`` column with the contents of each row's source file.

    If given, ``version_col`` selects the version of the file. Each task reads the files for its
    own rows, so repartition ``sources_df`` first.
    """
    spark = sources_df.sparkSession
    folder = absolute_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(folder)

        def read_file(row: dict) -> bytes:
            relative_path = file_name(row[SOURCE_KEY], row.get(version_col))
            with fs.open_input_stream(f"{root}/{relative_path}") as file:
                return file.readall()

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                csv_texts = pa.array(map(read_file, chunk.to_pylist()), pa.string())
                yield chunk.append_column("csv_text", csv_texts)

    schema = f"{sources_df.schema.toNullable().toDDL()}, csv_text string"
    return sources_df.mapInArrow(read_partition, schema)
