"""DataFrame-level cleaning and reshaping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, struct

from clareira.functions.cells import clean, empty_to_null, number
from clareira.layout import AMAZON, Layout


def strip_non_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove all characters except ASCII digits and hyphens from ``columns``."""
    return df.withColumns({name: clean(name) for name in columns})


def clean_for_store(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean ``columns`` for the keyed table: empty cells become null and ``n/d`` becomes ''."""
    return df.withColumns({name: clean(empty_to_null(name)) for name in columns})


def cast_measures(
    df: DataFrame, columns: Sequence[str], dtype: str = "int"
) -> DataFrame:
    """Parse ``columns`` as whole numbers of type ``dtype``; unparseable cells become null."""
    return df.withColumns({name: number(name, dtype) for name in columns})


def exclude_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``, preserving the order of the rest. Unknown names are ignored."""
    return df.select(*[name for name in df.columns if name not in columns])


def name_cells(
    df: DataFrame, names: Sequence[str], array_col: str = "cells"
) -> DataFrame:
    """Split an array of cells into columns by position. Empty and missing cells become null."""
    cell_cols = {
        name: empty_to_null(get(array_col, index)) for index, name in enumerate(names)
    }
    return df.withColumns(cell_cols).drop(array_col)


def to_long(
    df: DataFrame,
    keep: Sequence[str],
    label_col: str,
    entries: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and entry.

    The output has the ``keep`` columns, the entry name in ``label_col``, then the entry's columns.
    Unlike ``DataFrame.unpivot``, this supports multiple value columns per entry.
    """
    structs = [
        struct(
            lit(name).alias(label_col),
            *[value.alias(field) for field, value in values.items()]
        )
        for name, values in entries.items()
    ]
    return df.select(*keep, inline(array(*structs)))


def unpivot_states(df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Unpivot the state columns, keeping null and empty cells and repeating the other columns."""
    id_cols = [name for name in df.columns if name not in layout.states]
    return df.unpivot(
        id_cols, list(layout.states), layout.state_field, layout.value_field
    )


def footer_to_long(
    footers: DataFrame, id_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """Unpivot footer cells, total included, to ``measure``, 0-based ``sort_no`` and ``cell``."""
    entries = {
        name: {"sort_no": lit(index), "cell": col(name)}
        for index, name in enumerate(layout.measures)
    }
    return to_long(footers, id_cols, "measure", entries)
