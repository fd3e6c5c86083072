"""A stateful operator that emits a cell only when its offset is the highest seen for that cell.

The state holds only the highest offset per cell; the values stay in the keyed table. Spark stores
the state on the executors' disks and writes a changelog to the checkpoint, so each batch reads and
writes only the state for its own keys.

Every state access is a round trip between Python and the JVM, and a source sends its periods
together. Periods that differ only in their last character, such as the years of a decade, therefore
share one state entry. Cleaned periods use an alphabet of eleven characters, which limits an entry
to eleven rows.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    lpad,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clareira.layout import SOURCE_KEY, Layout
from clareira.operators.messages import offset_parts

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_NAME = "offsets"

_STATE_KEY_COLUMNS = (SOURCE_KEY, "stem")
_CELL_FIELD_TYPES = dict(
    period="string", place="int", offset="string", text="string", total="string"
)


def _sortable_offset(records_df: DataFrame) -> Column:
    """Encode a simple or composite offset as a hex string that preserves its sort order."""
    unsigned_parts = (
        part.bitwiseXOR(lit(-(2**63))) for part in offset_parts(records_df)
    )
    return concat(*[lpad(F.hex(part), 16, "0") for part in unsigned_parts])


def _find_group_ends(batch: pa.RecordBatch, *key_cols: str) -> np.ndarray:
    """Return the index of the last row in each group of consecutive rows with equal ``key_cols``."""
    change_masks = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).fill_null(True)
        for name in key_cols
    ]
    is_group_end = np.any(
        [mask.to_numpy(zero_copy_only=False) for mask in change_masks], axis=0
    )
    return np.append(np.flatnonzero(is_group_end), len(batch) - 1)


def _combine_by_state_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one row per state key, keeping the latest record for each cell.

    This map-side combine prevents a hot key from overloading a task.
    """
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by(
            [(name, "ascending") for name in batch.schema.names]
        )
        latest = sorted_batch.take(
            _find_group_ends(sorted_batch, SOURCE_KEY, "period", "place")
        )
        group_ends = _find_group_ends(latest, *_STATE_KEY_COLUMNS)
        list_arrays = {
            n: pa.ListArray.from_arrays(np.append(0, group_ends + 1), latest[n])
            for n in _CELL_FIELD_TYPES
        }
        yield pa.record_batch(
            {name: latest[name].take(group_ends) for name in _STATE_KEY_COLUMNS}
            | list_arrays
        )


class CellOffsetProcessor(StatefulProcessor):
    """Track the highest offset of each of a period's ``width`` cells. The last cell is the total."""

    def __init__(self, width: int):
        self._width = width

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState(
            STATE_NAME, "periods map<string, array<string>>"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        (stored_offsets,) = self._state.get() or ({},)
        offsets = defaultdict(lambda: [""] * self._width, stored_offsets)
        updates = defaultdict(lambda: [None] * self._width)
        for row in rows:
            for period, value_index, offset, value, total in zip(
                *(row[name] for name in _CELL_FIELD_TYPES)
            ):
                for cell_index, text in ((value_index, value), (-1, total)):
                    if offset > offsets[period][cell_index]:
                        offsets[period][cell_index], updates[period][cell_index] = (
                            offset,
                            text,
                        )
        if updates:
            self._state.update((dict(offsets),))
            yield Row(
                source=key[0], periods=list(updates), texts=list(updates.values())
            )

    def close(self) -> None:
        """Do nothing; there are no resources to release."""


def get_updated_cells(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Pivot a stream of long-format records into one wide row of updated cells per batch and key.

    A cell is null unless the batch contains its highest ``msg_offset`` so far, so stale and
    duplicate messages produce no output. Periods must already be cleaned, and every record's state
    must be in ``layout.states``.
    """
    value_index = array_position(lit(list(layout.states)), col(layout.state_field)) - 1
    cells_df = records_df.select(
        SOURCE_KEY,
        left(layout.period, length(layout.period) - 1).alias("stem"),
        col(layout.period).alias("period"),
        value_index.cast("int").alias("place"),
        _sortable_offset(records_df).alias("offset"),
        col(layout.value_field).alias("text"),
        col(layout.total).alias("total"),
    )
    arrays_ddl = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _CELL_FIELD_TYPES.items()
    )
    combined_df = cells_df.mapInArrow(
        _combine_by_state_key, f"{SOURCE_KEY} bigint, stem string, {arrays_ddl}"
    )
    updated_df = combined_df.groupBy(*_STATE_KEY_COLUMNS).transformWithState(
        CellOffsetProcessor(len(layout.measures)),
        "source bigint, periods array<string>, texts array<array<string>>",
        outputMode="append",
        timeMode="none",
    )
    exploded_df = updated_df.select("source", inline(arrays_zip("periods", "texts")))
    measure_cols = [get("texts", index) for index in range(len(layout.measures))]
    return exploded_df.select("source", "periods", *measure_cols).toDF(
        SOURCE_KEY, *layout.columns
    )
