"""Column expressions for parsing and serializing CSV text.

Spark's CSV reader uses one header per scan and does not expose a record's field count, and its
writer rewrites line breaks inside quoted fields. These expressions support what it cannot:
per-file headers, records with too few or too many fields, and byte-exact output.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from clareira.functions.cells import ColumnOrName, to_column

LINE_END = "\r\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, preserving quotes and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: ColumnOrName) -> Column:
    """Return the first record, or null if there is none, without splitting the rest."""
    return regexp_substr(text, lit(_RECORD))


def ends_in_quotes(line: ColumnOrName, begins_in_quotes: bool) -> Column:
    """Return true if a line ends inside a quoted field, so its record continues on the next."""
    line = to_column(line)
    prefixed_line = concat(lit('"'), line) if begins_in_quotes else line
    return when(line.contains('"'), prefixed_line.rlike(_UNCLOSED_QUOTE)).otherwise(
        begins_in_quotes
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them."""
    record = to_column(record)
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def last_header_index(header: ColumnOrName, name: Column) -> Column:
    """Return the zero-based index of the last ``name`` in a header, or null if it is absent."""
    position_from_end = nullif(array_position(reverse(header), name), lit(0))
    return (size(header) - position_from_end).cast("int")


def render_header(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=LINE_END).writerow(columns)
    return buffer.getvalue()


def render_record(cells: Sequence[ColumnOrName]) -> Column:
    """Serialize a CSV record with minimal quoting. Null and empty values are both left blank."""
    return concat_ws(",", *[_quote(coalesce(cell, lit(""))) for cell in cells])


def _quote(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
