"""Serialization of long-format records to and from keyed messages."""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_xor,
    bool_and,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    nvl,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from clareira.functions.cells import clean, number
from clareira.functions.lenient import parse_values_lenient, infer_payload_schema
from clareira.functions.payloads import (
    dict_text,
    parse_dict_fields,
    is_plain_payload,
    parse_json_fields,
    json_text,
    parse_plain_fields,
)
from clareira.layout import AMAZON, SOURCE_KEY, TOPIC, Layout
from clareira.operators.keyed import latest_by_key
from clareira.operators.reshape import cast_measures, unpivot_states

PayloadStyle = Literal["dict", "json"]

_CONTENT_COLUMNS = ("msg_key", "msg_value")
_RAW_COLUMNS = ("topic", *_CONTENT_COLUMNS)

# Patterns for a plain payload's period: after cleaning, it is non-empty or exactly four digits.
_STRIPPED_CHARS_PATTERN = r"[^'\\0-9-]*+"
KEYED_PERIOD_PATTERN = rf"{_STRIPPED_CHARS_PATTERN}[0-9-][^'\\]*+"
YEARLY_PERIOD_PATTERN = (
    rf"(?:{_STRIPPED_CHARS_PATTERN}[0-9]){{4}}{_STRIPPED_CHARS_PATTERN}"
)


def format_record(
    records: DataFrame, style: PayloadStyle = "dict", layout: Layout = AMAZON
) -> DataFrame:
    """Replace each record's four fields with ``msg_key`` (the state) and ``msg_value``."""
    serialize = {"dict": dict_text, "json": json_text}[style]
    message_columns = {
        "msg_key": col(layout.state_field),
        "msg_value": serialize(layout.record_fields),
    }
    return records.withColumns(message_columns).drop(*layout.record_fields)


def encode_message(formatted: DataFrame) -> DataFrame:
    """Encode the message key and value as UTF-8 bytes."""
    return formatted.withColumns(
        {name: col(name).cast("binary") for name in _CONTENT_COLUMNS}
    )


def decode_message(messages: DataFrame) -> DataFrame:
    """Decode the message key and value to strings; the inverse of :func:`encode_message`."""
    return messages.withColumns(
        {name: col(name).cast("string") for name in _CONTENT_COLUMNS}
    )


def to_messages(
    records: DataFrame, style: PayloadStyle = "dict", layout: Layout = AMAZON
) -> DataFrame:
    return encode_message(format_record(records, style, layout))


def from_messages(
    messages: DataFrame, style: PayloadStyle = "dict", layout: Layout = AMAZON
) -> DataFrame:
    """Deserialize the output of :func:`to_messages`, for topics that only this library writes to."""
    metadata_columns = [name for name in messages.columns if name not in _RAW_COLUMNS]
    if style == "json":
        record = parse_json_fields("msg_value", layout.record_fields)
        return messages.select(*metadata_columns, record.alias("_record")).select(
            *metadata_columns, "_record.*"
        )
    fields = parse_dict_fields("msg_value", layout.record_fields)
    return messages.select(
        *metadata_columns, *[value.alias(name) for name, value in fields.items()]
    )


def filter_by_topic(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    return messages.filter(col("topic") == topic)


def offset_parts(messages: DataFrame) -> list[Column]:
    """Return the components of ``msg_offset``, most significant first: one, or three for Kafka."""
    data_type = messages.schema["msg_offset"].dataType
    offset = col("msg_offset")
    parts = (
        [offset[name] for name in data_type.names]
        if isinstance(data_type, StructType)
        else [offset]
    )
    return [part.cast("bigint") for part in parts]


def filter_revised_periods(
    messages: DataFrame,
    published: DataFrame,
    run_key: Sequence[str],
    attempt_key: Sequence[str],
    layout: Layout = AMAZON,
) -> DataFrame:
    """Keep all messages of the periods whose content changed in a new attempt at each run.

    Each cleaned period is compared with the last attempt in ``published`` that sent it. A changed
    period is republished in full, with all of its rows, so that its last row still takes
    precedence. A change in row position alone does not count as a revision.
    """
    period = clean(parse_dict_fields("msg_value", layout.record_fields)[layout.period])
    new, old = (
        side.withColumn("_period", nvl(period, lit("")))
        for side in (messages, published)
    )
    cell_key = [*run_key, "_period", "msg_key"]
    aggregates = (
        count("*"),
        bit_xor(xxhash64("msg_value")),
        max_by("msg_value", "row_no"),
    )
    checksum = struct(*aggregates).alias("content")
    last_published = latest_by_key(
        old.groupBy(*cell_key, *attempt_key).agg(checksum), cell_key, attempt_key
    )
    changed = (
        new.groupBy(*cell_key)
        .agg(checksum)
        .join(last_published, [*cell_key, "content"], "left_anti")
    )
    return new.join(changed, [*run_key, "_period"], "left_semi").select(
        *messages.columns
    )


def key_text() -> Column:
    """Return the message key as a string, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(col("msg_key").cast("string"))


def is_corrupt(layout: Layout = AMAZON) -> Column:
    return ~is_plain_payload("msg_value", layout.record_fields)


def decode(messages: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Add ``is_corrupt`` and the four record fields, which are null for corrupt payloads."""
    fields = parse_plain_fields("msg_value", layout.record_fields)
    flagged = messages.withColumn("is_corrupt", is_corrupt(layout))
    return flagged.withColumns(
        {name: when(~col("is_corrupt"), value) for name, value in fields.items()}
    )


def is_usable(
    layout: Layout = AMAZON,
    period_pattern: str | None = None,
    known_state: bool = False,
) -> Column:
    """Match plain payloads, optionally requiring ``period_pattern`` and a state in ``layout``."""
    field_patterns = {layout.period: period_pattern} if period_pattern else {}
    if known_state:
        field_patterns[layout.state_field] = (
            f"(?:{'|'.join(map(re.escape, layout.states))})"
        )
    return is_plain_payload("msg_value", layout.record_fields, field_patterns)


def parse_usable_messages(
    messages: DataFrame,
    layout: Layout = AMAZON,
    period_pattern: str | None = None,
    known_state: bool = False,
) -> DataFrame:
    """Filter to usable messages and parse their four record fields.

    Fields are left raw, except that the period is cleaned when ``period_pattern`` is given.
    """
    fields = parse_plain_fields("msg_value", layout.record_fields)
    if period_pattern:
        fields[layout.period] = clean(fields[layout.period])
    return messages.filter(is_usable(layout, period_pattern, known_state)).withColumns(
        fields
    )


def recover_corrupt(messages: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Deduplicate corrupt messages and add ``recovered`` and their leniently parsed fields."""
    corrupt = messages.filter(is_corrupt(layout)).distinct()
    parsed = corrupt.withColumn(
        "_values", parse_values_lenient("msg_value", layout.record_fields)
    )
    fields = {
        name: get("_values", index) for index, name in enumerate(layout.record_fields)
    }
    return parsed.withColumns({"recovered": isnotnull("_values"), **fields}).drop(
        "_values"
    )


def build_schema_registry(messages: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Report the version, traffic and consumer compatibility of each topic's payload schemas.

    Versions are numbered by first offset, so later messages never renumber them. Unparseable
    payloads share the null schema, which has no version. Only non-plain payloads go through the
    Python UDF.
    """
    expected_fields = [f"{name}:string" for name in sorted(layout.record_fields)]
    # A single-quoted Python literal cannot contain a raw line break or null byte.
    single_line_patterns = dict.fromkeys(layout.record_fields, r"[^'\\\r\n\x00]*+")
    is_plain = is_plain_payload("msg_value", layout.record_fields, single_line_patterns)
    id_columns = ["topic", "msg_offset", SOURCE_KEY]
    plain = messages.filter(is_plain).select(
        *id_columns, lit(expected_fields).alias("fields")
    )
    inferred = messages.filter(~is_plain).select(
        *id_columns, infer_payload_schema("msg_value").alias("fields")
    )
    is_compatible = size(array_except(lit(expected_fields), "fields")).eqNullSafe(0)
    message_schemas = plain.union(inferred).select(
        *id_columns,
        array_join("fields", ",").alias("schema_text"),
        is_compatible.alias("fits"),
    )
    schemas = (
        message_schemas.distinct()
        .groupBy("topic", "schema_text")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            count_distinct(SOURCE_KEY).alias("sources"),
            bool_and("fits").alias("is_compatible"),
        )
    )
    is_parseable = isnotnull("schema_text")
    version_window = Window.partitionBy("topic", is_parseable).orderBy("first_offset")
    version = when(is_parseable, row_number().over(version_window)).alias("version_no")
    return schemas.select(*schemas.columns[:2], version, *schemas.columns[2:])


def compact(messages: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Keep each cell's latest plain message, unmodified, with a count of those it ``superseded``."""
    cell_key = [SOURCE_KEY, layout.period, layout.state_field]
    value_columns = [name for name in messages.columns if name != SOURCE_KEY]
    deduplicated = messages.filter(~is_corrupt(layout)).distinct()
    records = deduplicated.withColumns(
        parse_plain_fields("msg_value", layout.record_fields)
    )
    latest = records.groupBy(*cell_key).agg(
        max_by(struct(*value_columns), "msg_offset").alias("_message"),
        (count("*") - 1).alias("superseded"),
    )
    return latest.select(SOURCE_KEY, "_message.*", "superseded").select(
        *messages.columns, "superseded"
    )


def reconcile(
    messages: DataFrame, stored: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Return the cells whose latest message has no stored row or differs from the stored value."""
    cell_key = [*layout.key, layout.state_field]
    sent_cells = parse_usable_messages(
        messages, layout, KEYED_PERIOD_PATTERN, known_state=True
    ).select(*cell_key, "msg_offset", number(layout.value_field).alias("sent_value"))
    typed_rows = cast_measures(
        stored.select(*layout.key, *layout.states), layout.states
    )
    stored_cells = unpivot_states(typed_rows, layout).select(
        *cell_key,
        col(layout.value_field).alias("stored_value"),
        lit(True).alias("found"),
    )
    joined = latest_by_key(sent_cells, cell_key, ["msg_offset"]).join(
        stored_cells, cell_key, "left"
    )
    problem = when(isnull("found"), "not_stored").when(
        ~col("sent_value").eqNullSafe(col("stored_value")), "differs"
    )
    classified = joined.select(
        *cell_key, "sent_value", "stored_value", problem.alias("problem")
    )
    return classified.filter(isnotnull("problem"))


def find_misrouted(messages: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Count, per source, state and key, the plain messages whose key is not the payload's state."""
    records = parse_usable_messages(messages, layout)
    misrouted = records.filter(
        ~col("msg_key").eqNullSafe(col(layout.state_field).cast("binary"))
    )
    group_key = [SOURCE_KEY, layout.state_field, "key_text"]
    deduplicated = (
        misrouted.withColumn("key_text", key_text())
        .select(*group_key, "msg_offset")
        .distinct()
    )
    return deduplicated.groupBy(*group_key).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
