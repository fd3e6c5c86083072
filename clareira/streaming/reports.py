"""Reports updated incrementally from the topic. A resent value overwrites the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
)

from clareira.execution import cached
from clareira.functions.cells import join_matching_names, number
from clareira.functions.times import truncate_to_day
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import messages
from clareira.operators.keyed import latest_by_key
from clareira.operators.reports import label_extremes
from clareira.streaming.runner import drain, each_batch, read_message_stream
from clareira.workspace import OutputTarget, Workspace


def track_state_totals(
    stream_df: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Upsert the latest value for each year, and recompute totals for the series in each batch."""
    series_key = [SOURCE_KEY, layout.state_field]
    cell_key = [*series_key, layout.period]
    records_df = messages.parse_usable_messages(
        stream_df, layout, messages.YEARLY_PERIOD_PATTERN, known_state=True
    ).select(*cell_key, "msg_offset", number(layout.value_field).alias("amount"))

    def aggregate_totals(cells_df: DataFrame) -> DataFrame:
        return cells_df.groupBy(*series_key).agg(
            count("*").alias("years"),
            count_if(isnull("amount")).alias("unreadable_years"),
            F.sum("amount").alias("total"),
        )

    yearly_table = workspace.keyed_table("yearly_figures", records_df.schema, cell_key)
    totals_table = workspace.keyed_table(
        "state_totals", aggregate_totals(records_df).schema, series_key
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(latest_by_key(batch_df, cell_key, ["msg_offset"])) as latest_df:
            yearly_table.upsert_newer(latest_df, ["msg_offset"])
            totals_table.upsert(
                aggregate_totals(yearly_table.matching(latest_df.select(*series_key)))
            )

    drain(
        workspace.spark,
        each_batch(records_df, workspace.checkpoint("state_totals"), process_batch),
    )
    return totals_table.read()


def stream_state_totals(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Incrementally update each state's all-time total from the topic."""
    workspace = Workspace.of(spark, out)
    return track_state_totals(read_message_stream(workspace, data_dir), workspace)


def track_period_report(
    stream_df: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Keep each year's latest total in the state store, and relabel extremes for changed sources."""
    latest_total = max_by(number(layout.total), "msg_offset").alias("total")
    totals_df = (
        messages.parse_usable_messages(
            stream_df, layout, messages.YEARLY_PERIOD_PATTERN
        )
        .groupBy(*layout.key)
        .agg(latest_total)
    )
    schema = f"{totals_df.schema.toDDL()}, band string"
    report_table = workspace.keyed_table("live_period_report", schema, layout.key)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df) as changed_df:
            unchanged_df = report_table.matching(changed_df.select(SOURCE_KEY)).join(
                changed_df, report_table.key, "left_anti"
            )
            all_years_df = changed_df.unionByName(unchanged_df.drop("band"))
            report_table.upsert(label_extremes(all_years_df, "total", [SOURCE_KEY]))

    checkpoint = workspace.checkpoint("period_report")
    drain(workspace.spark, each_batch(totals_df, checkpoint, process_batch, "update"))
    return report_table.read()


def stream_period_report(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Incrementally update the yearly totals from the topic, labeling the lowest and highest."""
    workspace = Workspace.of(spark, out)
    return track_period_report(read_message_stream(workspace, data_dir), workspace)


def track_invalid_rows(
    stream_df: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Maintain a table of periods with missing states or conflicting totals in a day's messages.

    The states seen are stored as a bitmask per day, period and total. Merging masks is idempotent,
    so duplicates and replays need no special handling, and a late message can clear an entry.
    """
    row_key = ["sent_day", SOURCE_KEY, layout.period]
    state_bits = {state: 1 << index for index, state in enumerate(layout.states)}
    state_index = array_position(lit(list(layout.states)), col(layout.state_field)) - 1
    records_df = messages.parse_usable_messages(
        stream_df, layout, known_state=True
    ).select(
        truncate_to_day("sent_at").alias("sent_day"),
        *layout.key,
        layout.total,
        call_function(
            "shiftleft", lit(1).cast("bigint"), state_index.cast("int")
        ).alias("seen"),
    )

    def merge_masks(masks_df: DataFrame) -> DataFrame:
        return masks_df.groupBy(*row_key, layout.total).agg(
            bit_or("seen").alias("seen")
        )

    def summarize_completeness(masks_df: DataFrame) -> DataFrame:
        seen_mask = bit_or("seen")
        missing_by_state = {
            state: seen_mask.bitwiseAND(bit) == 0 for state, bit in state_bits.items()
        }
        return masks_df.groupBy(*row_key).agg(
            bit_count(seen_mask).alias("states_seen"),
            join_matching_names(missing_by_state).alias("missing_states"),
            count("*").cast("int").alias("distinct_totals"),
        )

    masks_table = workspace.keyed_table(
        "states_seen", records_df.schema, [*row_key, layout.total]
    )
    invalid_table = workspace.keyed_table(
        "faulty_rows", summarize_completeness(records_df).schema, row_key
    )
    is_invalid = (col("missing_states") != "") | (col("distinct_totals") > 1)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(merge_masks(batch_df)) as new_masks_df:
            affected_keys_df = new_masks_df.select(*row_key)
            masks_table.upsert(
                merge_masks(
                    new_masks_df.unionByName(masks_table.matching(affected_keys_df))
                )
            )
            summary_df = summarize_completeness(masks_table.matching(affected_keys_df))
            invalid_table.merge(
                summary_df.filter(is_invalid), summary_df.filter(~is_invalid)
            )

    drain(
        workspace.spark,
        each_batch(records_df, workspace.checkpoint("faulty_rows"), process_batch),
    )
    return invalid_table.read().select(
        SOURCE_KEY, *[name for name in invalid_table.columns if name != SOURCE_KEY]
    )


def stream_row_completeness(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Check that each period's messages are complete for each day and have the same total."""
    workspace = Workspace.of(spark, out)
    return track_invalid_rows(read_message_stream(workspace, data_dir), workspace)
