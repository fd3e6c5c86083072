"""Serialize and parse payloads as Python dict literals (the topic's existing format) or JSON."""

import re
import sys
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    decode,
    format_string,
    from_json,
    is_valid_utf8,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from clareira.functions.cells import ColumnOrName, to_column

# Printable ASCII and Latin-1 characters. Most strings contain nothing else.
_COMMON_PRINTABLE_CHARS = r" -~\xA1-\xAC\xAE-\xFF"
# The subset that needs no escaping. The characters are listed individually so that the JVM regex
# engine uses a lookup table instead of testing each range in turn.
_UNESCAPED_CHARS = "".join(
    rf"\x{code:02X}"
    for code in range(256)
    if chr(code).isprintable() and chr(code) not in "'\\"
)
_SHORT_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_PLAIN_TEXT = r"[^'\\]*+"
_ANY_LITERAL = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|None"""
_LITERAL_TOKEN = r"(?s)\\x\w{2}|\\u\w{4}|\\U\w{8}|\\.|[^\\]++"


def python_literal(text: ColumnOrName) -> Column:
    """Format a string like Python's ``repr``: quoted and escaped, or a bare ``None`` for null."""
    text = to_column(text)
    quote = when(text.contains("'") & ~text.contains('"'), '"').otherwise("'")
    escaped = replace(text, lit("\\"), lit("\\\\"))
    escaped = replace(escaped, quote, concat(lit("\\"), quote))
    tokens = regexp_extract_all(escaped, lit(f"(?s)[{_COMMON_PRINTABLE_CHARS}]++|."), 0)
    fully_escaped = array_join(transform(tokens, _escape_token), "")
    return (
        when(text.isNull(), "None")
        .when(
            ~text.rlike(rf"\A[{_UNESCAPED_CHARS}]*+\z"),
            concat(quote, fully_escaped, quote),
        )
        .otherwise(concat(lit("'"), text, lit("'")))
    )


@cache
def _printable_char_class() -> str:
    """Build a regex character class of the characters that Python considers printable.

    The JVM's built-in classes cannot be used because they follow an older Unicode version.
    """
    flags = bytes(map(str.isprintable, map(chr, range(sys.maxunicode + 1))))
    char_ranges = (
        f"{chr(run.start())}-{chr(run.end() - 1)}" for run in re.finditer(b"\1+", flags)
    )
    return f"[{''.join(char_ranges)}]"


def _escape_token(piece: Column) -> Column:
    code_point = F.ascii(piece)
    escaped = when(piece.rlike(_printable_char_class()), piece)
    for character, escape in _SHORT_ESCAPES.items():
        escaped = escaped.when(piece == character, escape)
    return (
        escaped.when(code_point <= 0xFF, format_string(r"\x%02x", code_point))
        .when(code_point <= 0xFFFF, format_string(r"\u%04x", code_point))
        .otherwise(format_string(r"\U%08x", code_point))
    )


def literal_text(literal: ColumnOrName) -> Column:
    """Parse a Python string literal; the inverse of :func:`python_literal`."""
    literal = to_column(literal)
    unquoted = substr(literal, lit(2), length(literal) - 2)
    tokens = regexp_extract_all(unquoted, lit(_LITERAL_TOKEN), 0)
    unescaped = array_join(transform(tokens, _unescape_token), "")
    return when(literal.contains("\\"), unescaped).when(literal != "None", unquoted)


def _unescape_token(piece: Column) -> Column:
    # Prepend a byte order mark so that the decoder does not strip an escaped U+FEFF.
    utf32 = unhex(concat(lit("0000feff"), lpad(substr(piece, lit(3)), 8, "0")))
    text = when(~piece.startswith("\\"), piece)
    for character, escape in _SHORT_ESCAPES.items():
        text = text.when(piece == escape, character)
    text = text.when(length(piece) == 2, substr(piece, lit(2)))
    return text.otherwise(decode(utf32, "UTF-32"))


def dict_text(fields: Sequence[str]) -> Column:
    """Serialize the named string columns as a Python dict literal."""
    pairs = [concat(lit(f"{name!r}: "), python_literal(name)) for name in fields]
    return concat(lit("{"), concat_ws(", ", *pairs), lit("}"))


def json_text(fields: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _build_dict_pattern(value_patterns: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"'{re.escape(name)}': {pattern}" for name, pattern in value_patterns.items()
    )
    return rf"\A\{{{pairs}\}}\z"


def is_plain_payload(
    payload: ColumnOrName,
    fields: Sequence[str],
    field_patterns: Mapping[str, str] | None = None,
) -> Column:
    """Return true for a UTF-8 dict literal with exactly ``fields`` and no escapes or ``None``.

    ``field_patterns`` maps field names to regexes that their values must match, checked in the
    same pass.
    """
    value_patterns = dict.fromkeys(fields, _PLAIN_TEXT) | dict(field_patterns or {})
    pattern = _build_dict_pattern(
        {name: f"'{regex}'" for name, regex in value_patterns.items()}
    )
    text = to_column(payload).cast("string")
    return text.isNotNull() & is_valid_utf8(text) & text.rlike(pattern)


def parse_plain_fields(
    payload: ColumnOrName, fields: Sequence[str], quote: str = "'"
) -> dict[str, Column]:
    """Extract values by field name from a payload known to be plain (no escapes or nulls).

    A plain payload has exactly four quotes per field, so values are located by counting quotes from
    the nearer end, which avoids a second regex match.
    """
    text = to_column(payload).cast("string")

    def extract_field(position: int) -> Column:
        fields_after = len(fields) - position
        if fields_after < position:
            return substring_index(
                substring_index(text, quote, -4 * fields_after - 2), quote, 1
            )
        return substring_index(substring_index(text, quote, 4 * position), quote, -1)

    return {
        name: extract_field(position) for position, name in enumerate(fields, start=1)
    }


def parse_dict_fields(
    payload: ColumnOrName, fields: Sequence[str]
) -> dict[str, Column]:
    """Extract values by field name from any payload produced by :func:`dict_text`."""
    text = to_column(payload).cast("string")
    pattern = _build_dict_pattern(dict.fromkeys(fields, f"({_ANY_LITERAL})"))
    is_plain = ~text.contains("\\") & ~text.contains('"') & ~text.contains(": None")
    plain_values = parse_plain_fields(payload, fields)
    return {
        name: when(is_plain, plain_values[name]).otherwise(
            literal_text(regexp_extract(text, pattern, position))
        )
        for position, name in enumerate(fields, start=1)
    }


def parse_json_fields(payload: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse a payload produced by :func:`json_text` into a struct of strings.

    Only payloads with an escape or a null go through the JSON parser, which is three times slower.
    """
    text = to_column(payload).cast("string")
    plain_values = [
        value.alias(name)
        for name, value in parse_plain_fields(payload, fields, '"').items()
    ]
    schema = ", ".join(f"`{name}` string" for name in fields)
    parsed = from_json(text, schema, {"mode": "FAILFAST"})
    return when(text.contains("\\") | text.contains(":null"), parsed).otherwise(
        struct(*plain_values)
    )
