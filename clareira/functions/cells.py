"""Column expressions for cleaning, casting and labelling cell values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    translate,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Maps the Unicode minus sign and full-width digits to their ASCII equivalents.
_UNICODE_NUMERIC_TRANSLATION = ("\N{MINUS SIGN}０１２３４５６７８９", "-0123456789")
_NUMBER_PATTERN = (
    r"\A[^0-9-]*+"
    r"(-?(?>[1-9][0-9]{0,2}(?:[.,\xA0 ][0-9]{3}(?![0-9]))+|[0-9]+))"
    r"(?:[.,]([0-9]++))?+"
    r"(?!-[0-9])"
)


def to_column(cell: ColumnOrName) -> Column:
    return col(cell) if isinstance(cell, str) else cell


def clean(cell: ColumnOrName) -> Column:
    """Keep only ASCII digits and hyphens, preserving nulls.

    This is meant for integers and is lossy: ``1.234`` becomes ``1234``, but ``12,5`` becomes
    ``125`` and ``42 km2`` becomes ``422``.
    """
    return regexp_replace(cell, "[^0-9-]", "")


def number(cell: ColumnOrName, dtype: str = "int") -> Column:
    """Clean a cell and cast it to ``dtype``; return null if it is not numeric or overflows."""
    # A failed cast throws internally, so null out empty strings, the most common failure, first.
    return nullif(clean(cell), lit("")).try_cast(dtype)


def intended_number(cell: ColumnOrName) -> Column:
    """Parse the first formatted number in a cell; return null if there is none or it is a range.

    Separators between groups of three digits are thousands separators, and any other comma or
    point is a decimal separator. Trailing units and notes are ignored: ``12,5 km2`` is 12.5.
    """
    text = translate(cell, *_UNICODE_NUMERIC_TRANSLATION)
    integer_part, fraction = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2)
    )
    return when(
        integer_part != "",
        concat(clean(integer_part), lit("."), fraction).cast("double"),
    )


def empty_to_null(cell: ColumnOrName) -> Column:
    return when(to_column(cell) != "", to_column(cell))


def is_missing(cell: ColumnOrName) -> Column:
    """Return true for null, the exact string ``None``, and empty or whitespace-only strings."""
    cell = to_column(cell)
    return cell.isNull() | cell.rlike(r"\A(?:None|\p{IsWhite_Space}*+)\z")


def is_year(text: ColumnOrName) -> Column:
    return to_column(text).rlike(r"\A[0-9]{4}\z")


def is_footer_label(text: ColumnOrName) -> Column:
    """Return true if a raw period cell marks the footer row of percentage changes."""
    return coalesce(to_column(text).startswith("Var."), lit(False))


def extract_percent_text(cell: ColumnOrName) -> Column:
    """Strip ``%`` from both ends of a raw cell; return the rest if it is a decimal, else null."""
    return regexp_substr(btrim(cell, lit("%")), lit(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"))


def parse_percent(cell: ColumnOrName) -> Column:
    """Parse a percentage such as ``-29%`` to -29.0; return null for any other format."""
    return extract_percent_text(cell).try_cast("double")


def label_sign(change: ColumnOrName) -> Column:
    change = to_column(change)
    return when(change < 0, "decrease").when(change >= 0, "no_decrease")


def label_band(
    value: ColumnOrName, min_value: ColumnOrName, max_value: ColumnOrName
) -> Column:
    """Label a value ``min``, ``max`` or ``within``. ``min`` takes precedence; null stays null."""
    value = to_column(value)
    return (
        when(value == to_column(min_value), "min")
        .when(value == to_column(max_value), "max")
        .when(value.isNotNull(), "within")
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def count_true(conditions: Mapping[str, Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum(when(condition, 1).otherwise(0) for condition in conditions.values())


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null instead of failing when the denominator is zero."""
    return try_divide(to_column(numerator).cast("double"), to_column(denominator))


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    return safe_divide(100 * (to_column(new).cast("bigint") - to_column(old)), old)
