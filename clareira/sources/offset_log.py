"""A message table partitioned by offset range, so offset lookups avoid a full table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, shiftright
from pyspark.sql.types import StructType

from clareira.operators.messages import offset_parts
from clareira.sources.tables import AppendTable

RANGE_COLUMN = "offset_range"
RANGE_BITS = 24
# Range ids wrap around, which caps the number of distinct ranges that a batch can touch.
_NUM_RANGES = 2**16


def _offset_range_column(df: DataFrame) -> Column:
    leading_part = offset_parts(df)[0]
    return (
        pmod(shiftright(leading_part, RANGE_BITS), _NUM_RANGES)
        .cast("int")
        .alias(RANGE_COLUMN)
    )


class OffsetLog(AppendTable):
    """An append-only table that is also partitioned by ranges of 16 million ``msg_offset`` values.

    For Kafka offsets, whose leading field is a millisecond timestamp, a range is under five hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType | str,
        *parts: str
    ):
        super().__init__(spark, name, folder, schema, *parts, RANGE_COLUMN)

    def read(self, first: int = 1, last: int | None = None) -> DataFrame:
        return super().read(first, last).drop(RANGE_COLUMN)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        return super().append(df.select("*", _offset_range_column(df)), tag)

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key, which includes the offset, is not in the table.

        Dynamic partition pruning limits the scan to the ranges present in ``df``. An old message in
        a batch of new ones therefore adds one range to the scan, not every range in between.
        """
        if not self.commits:
            return df
        # Dynamic partition pruning needs a filter on this side of the join, so add an always-true one.
        ranges_df = (
            df.select(_offset_range_column(df))
            .distinct()
            .filter(col(RANGE_COLUMN) >= 0)
        )
        pruned_df = super().read().join(broadcast(ranges_df), RANGE_COLUMN, "left_semi")
        return df.join(pruned_df.select(*key), list(key), "left_anti").select(
            *df.columns
        )
