"""Value-level lineage from the source page through the file, topic and store stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, struct, when

from clareira.functions.cells import clean, is_year, number
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import messages
from clareira.operators.reshape import to_long

_STAGE_COLUMNS = {
    "page": "page_value",
    "file": "file_value",
    "topic": "topic_value",
    "store": "stored_value",
}


def trace_lineage(
    page_rows_df: DataFrame,
    file_rows_df: DataFrame,
    topic_log_df: DataFrame,
    stored_df: DataFrame,
    layout: Layout = AMAZON,
) -> DataFrame:
    """Trace each yearly page value through every stage; ``first_break`` is the first that differs.

    Pages and files use the last row per year, and the topic uses the latest message per cell.
    All four stages are unioned and aggregated once by source and year, which avoids joins.
    """

    def select_stage(
        df: DataFrame, stage: str, year: Column, order_col: Column
    ) -> DataFrame:
        state_values = array(*map(number, layout.states))
        version = struct(order_col.alias("order"), state_values.alias("figures")).alias(
            stage
        )
        return df.filter(is_year(year)).select(
            SOURCE_KEY, year.cast("int").alias("year_no"), version
        )

    period = col(layout.period)
    topic_df = messages.parse_usable_messages(
        topic_log_df, layout, messages.YEARLY_PERIOD_PATTERN, known_state=True
    ).select(
        SOURCE_KEY,
        period.cast("int").alias("year_no"),
        layout.state_field,
        struct("msg_offset", number(layout.value_field).alias("figure")).alias("topic"),
    )
    all_stages_df = (
        topic_df.unionByName(
            select_stage(page_rows_df, "page", clean(period), col("row_no")), True
        )
        .unionByName(
            select_stage(file_rows_df, "file", clean(period), col("row_no")), True
        )
        .unionByName(select_stage(stored_df, "store", period, lit(0)), True)
    )
    state_col = col(layout.state_field)
    latest_values = [
        F.max(when(state_col == state, col("topic")))["figure"]
        for state in layout.states
    ]
    yearly_df = all_stages_df.groupBy(SOURCE_KEY, "year_no").agg(
        *[F.max(stage)["figures"].alias(stage) for stage in ("page", "file", "store")],
        array(*latest_values).alias("topic"),
    )
    fields_by_state = {
        state: {
            col_name: col(stage)[index] for stage, col_name in _STAGE_COLUMNS.items()
        }
        for index, state in enumerate(layout.states)
    }
    page_years_df = yearly_df.filter(isnotnull("page"))
    page_value = col("page_value")
    long_df = to_long(
        page_years_df, [SOURCE_KEY, "year_no"], layout.state_field, fields_by_state
    )
    mismatches = [
        when(~page_value.eqNullSafe(col(col_name)), stage)
        for stage, col_name in _STAGE_COLUMNS.items()
    ]
    return long_df.withColumn("first_break", coalesce(*mismatches))
