"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
id to its bundle, frame and offset within that frame. A single-record lookup reads only one frame.
Spark commits the index last, so orphaned bundles from lost executors are never read.
"""

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    split_part,
    substring,
    when,
)

from clareira.execution import scratch, default_partition_count
from clareira.llm.corpus import join_salting_hot_keys, null_to_empty
from clareira.llm.seekable import read_frame_offsets, build_seek_table
from clareira.sources.folders import absolute_path
from clareira.sources.source_files import connect, write_file_atomically

INDEX_SCHEMA = "record_id string, bundle string, frame int, offset int, length int"
RECORDS_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ROWS_PER_SLICE = 128
_FRAMES_PER_READ = 16


def _record_id(page_id: Column, sha256: Column) -> Column:
    parts = (
        lit("urn:page"),
        null_to_empty(page_id.cast("string")),
        substring(sha256, 1, 16),
    )
    return concat_ws(":", *parts)


def extract_page_id(record_id: Column) -> Column:
    return split_part(record_id, lit(":"), lit(3)).try_cast("bigint")


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record with HTTP headers only."""
    payload = page["payload"]
    refers_to = page["refers_to"]
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = (
        f"{http_prefix}{len(payload)}".encode()
        + _HEADER_TERMINATOR
        + (b"" if refers_to else payload)
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", _URI_SAFE_CHARS),
        **(
            {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": f"<{refers_to}>",
            }
            if refers_to
            else {}
        ),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_HEADER_TERMINATOR)
    warc_fields = _fields(warc_header)
    http_header, _, payload = body[: int(warc_fields["Content-Length"])].partition(
        _HEADER_TERMINATOR
    )
    digest = warc_fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_fields["WARC-Type"] == "response"
    if is_response and _sha1(payload) != digest:
        raise ValueError(
            f"the payload of {warc_fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": warc_fields["WARC-Record-ID"].strip("<>"),
        "record_type": warc_fields["WARC-Type"],
        "target_uri": warc_fields["WARC-Target-URI"],
        "refers_to": warc_fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload_bytes": int(_fields(http_header)["Content-Length"]),
        "payload": payload if is_response else None,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


class _Frame(NamedTuple):
    compressed: bytes
    size: int
    places: list[tuple[str, int, int]]


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, flushing each once it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _build_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[_Frame]:
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    for batch in _batch_by_size(records, lambda record: len(record[1]), frame_bytes):
        content, locations = bytearray(), []
        for record_id, record in batch:
            locations.append((record_id, len(content), len(record)))
            content += record
        yield _Frame(compressor.compress(content), len(content), locations)


def _write_bundle(frames: list[_Frame], folder: str) -> pa.RecordBatch:
    """Write frames to a content-addressed bundle file and return their index rows."""
    seek_table = build_seek_table(
        [(len(frame.compressed), frame.size) for frame in frames]
    )
    content = b"".join([*(frame.compressed for frame in frames), seek_table])
    name, (fs, root) = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst", connect(
        folder
    )
    write_file_atomically(fs, f"{root}/bundles/{name}", [content])
    rows = [
        (record_id, name, frame_index, offset, length)
        for frame_index, frame in enumerate(frames)
        for record_id, offset, length in frame.places
    ]
    types = [pa.string()] * 2 + [pa.int32()] * 3
    columns = [pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)]
    return pa.record_batch(
        columns, names=["record_id", "bundle", "frame", "offset", "length"]
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**26,
) -> DataFrame:
    """Write each row (``page_id``, ``url``, ``html``) to a new archive and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ``page_id`` becomes a response and the others become revisits that refer to it. A frame
    holds about ``frame_bytes`` of whole records and a bundle about ``bundle_bytes``, which bounds
    task memory. Heavily duplicated payloads are salted across tasks to avoid skew. All records are
    timestamped with ``date``, which defaults to the current time.

    Null html becomes an empty payload, and a null URL becomes ``about:blank``. Duplicate rows each
    produce a record, with the same id and type. A page with a null id is never a revisit target.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    folder = absolute_path(spark, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (page["record_id"], _serialize_record(page, warc_date))
            for page in _iter_rows(batches)
        )
        for frames in _batch_by_size(
            _build_frames(records, frame_bytes), lambda frame: frame.size, bundle_bytes
        ):
            yield _write_bundle(frames, folder)

    payload = null_to_empty(col("html")).cast("binary")
    url = col("url").cast("binary")
    payloads = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    # SHA-1 has known collisions, so it is recorded but not used for deduplication.
    payloads = payloads.withColumn("sha256", sha2("payload", 256))
    originals = (
        payloads.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("original"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    with scratch(spark) as materialize:
        joined = join_salting_hot_keys(
            payloads, materialize(originals), "sha256", "page_id", "url", how="left"
        )
        records = joined.select(
            _record_id(col("page_id"), col("sha256")).alias("record_id"),
            when(is_revisit, _record_id(col("original"), col("sha256"))).alias(
                "refers_to"
            ),
            "url",
            "payload",
        )
        records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read and parse the records referenced by the given rows of an archive's index.

    Pass the whole index for a full scan, or filter or join it for lookups: only the referenced
    frames are read. ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` describe the full
    payload even for a revisit, whose ``payload`` is null. A corrupt frame or payload fails the job.
    """
    spark = index.sparkSession
    folder = absolute_path(spark, folder)
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    schema = pa.schema(
        zip((field.split()[0] for field in RECORDS_SCHEMA.split(", ")), types)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), decompressor = connect(folder), zstandard.ZstdDecompressor()
        for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter("bundle")):
            with fs.open_input_file(f"{root}/bundles/{bundle}") as file:
                frame_offsets = read_frame_offsets(file)
                for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                    start, end = frame_offsets[frame : frame + 2]
                    content = decompressor.decompress(file.read_at(end - start, start))
                    raw_records = (
                        content[row["offset"] : row["offset"] + row["length"]]
                        for row in frame_rows
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, raw_records)), schema
                    )

    frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(default_partition_count(spark), "bundle", frame_bucket)
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, RECORDS_SCHEMA)
    )
