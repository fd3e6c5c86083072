"""SQL quoting and schema helpers for catalog statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


def sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Select and cast columns to match ``schema``, then append ``extra_columns`` unchanged."""
    input_types = {field.name: field.dataType for field in df.schema}
    columns = [
        (
            field.name
            if input_types.get(field.name) == field.dataType
            else col(field.name).cast(field.dataType)
        )
        for field in schema
    ]
    return df.select(*columns, *extra_columns)


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_name(name)} LOCATION {sql_string_literal(location)}"
    )
