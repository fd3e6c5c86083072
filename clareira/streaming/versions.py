"""Streaming jobs that publish each version of a source's repeatedly overwritten file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, sha2, struct

from clareira.execution import cached
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import messages
from clareira.operators.csv_files import (
    ARRIVAL_ORDER,
    HeaderNames,
    can_publish,
    assign_new_versions,
)
from clareira.operators.keyed import skew_safe_join, latest_by_key
from clareira.plans.messaging import FILE_HEADERS_SCHEMA, send_files
from clareira.sources.topics import Topic
from clareira.streaming.landing import read_landing_stream
from clareira.streaming.runner import drain, each_batch
from clareira.workspace import OutputTarget, Workspace

_OVERWRITE_SCHEMA = (
    f"{SOURCE_KEY} bigint, landed_at timestamp_ntz, file_id bigint, digest string"
)
_VERSION_SCHEMA = f"{_OVERWRITE_SCHEMA}, version_no int"


def publish_versions(
    files: DataFrame, workspace: Workspace, names: HeaderNames, layout: Layout = AMAZON
) -> Topic:
    """Assign version numbers to a stream of overwrites, and publish each version once, in order.

    An overwrite is a new version unless its content equals the content it replaces. Versions
    missing a period or total column keep their number and are recorded in ``unsendable_versions``.
    An overwrite that arrives after a later one was processed would restore stale data, so it is
    only recorded in ``overtaken_files``.
    """
    headers_schema = f"{FILE_HEADERS_SCHEMA}, version_no int"
    outbox = workspace.outbox("publish_replaced_csv", headers_schema, "file_id bigint")
    current_table = workspace.keyed_table(
        "current_files", _VERSION_SCHEMA, [SOURCE_KEY]
    )
    unsendable_table = workspace.append_table("unsendable_versions", _VERSION_SCHEMA)
    stale_table = workspace.append_table("overtaken_files", _OVERWRITE_SCHEMA)

    def publish_batch(batch: DataFrame, overwrites: DataFrame, tag: str) -> None:
        stored_versions = current_table.matching(overwrites.select(SOURCE_KEY))
        if current_table.version:
            last_arrivals = stored_versions.select(
                SOURCE_KEY, struct(*ARRIVAL_ORDER).alias("last")
            )
            joined = skew_safe_join(overwrites, last_arrivals, [SOURCE_KEY], "left")
            arrival = struct(*ARRIVAL_ORDER)
            stale_table.append(joined.filter(arrival < col("last")), tag)
            overwrites = joined.filter(nvl(arrival > col("last"), lit(True))).drop(
                "last"
            )
        with cached(assign_new_versions(overwrites, stored_versions)) as new_versions:
            versioned_files = batch.join(new_versions, [SOURCE_KEY, *ARRIVAL_ORDER])
            unsendable_table.append(versioned_files.filter(~can_publish(names)), tag)
            send_files(versioned_files.drop("digest"), outbox, names, layout)
            combined = stored_versions.union(new_versions).unionByName(
                overwrites, allowMissingColumns=True
            )
            max_versions = combined.groupBy(SOURCE_KEY).agg(
                F.max("version_no").alias("version_no")
            )
            current_table.upsert(
                latest_by_key(overwrites, [SOURCE_KEY], ARRIVAL_ORDER).join(
                    max_versions, SOURCE_KEY
                ),
                tag,
            )

    def process_batch(batch: DataFrame, tag: str) -> None:
        # The current files are written last, so a retried batch assigns the same version numbers.
        if not current_table.find(tag):
            digests = batch.select(
                SOURCE_KEY, *ARRIVAL_ORDER, sha2("csv_text", 256).alias("digest")
            )
            with cached(digests, fill=False) as overwrites:
                publish_batch(batch, overwrites, tag)

    drain(
        workspace.spark,
        each_batch(files, workspace.checkpoint("publish_versions"), process_batch),
    )
    return outbox.topic


def publish_replaced_csv(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    periods: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Publish each new version of each source's CSV file once, so newer data takes precedence.

    Reverting to earlier content also creates a new version. Returns the topic's decoded messages.
    """
    workspace = Workspace.of(spark, out)
    names = HeaderNames.of(AMAZON, periods, totals)
    # Backlog files may not be listed in arrival order.
    files = read_landing_stream(workspace, data_dir, in_one_batch=True)
    topic = publish_versions(files, workspace, names)
    period, state, value, total = AMAZON.record_fields
    return messages.from_messages(topic.log()).select(
        SOURCE_KEY,
        "version_no",
        "file_id",
        "row_no",
        state,
        period,
        value,
        total,
        "msg_offset",
    )
