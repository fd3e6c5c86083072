"""The schema of a published table, and the key columns that identify a row's source."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

SOURCE_KEY = "source_id"
SNAPSHOT_KEY = (SOURCE_KEY, "scraped_at")
STAGED_ROW_KEY = (*SNAPSHOT_KEY, "row_no")
TOPIC = "dados"


@dataclass(frozen=True)
class Layout:
    """A table with one row per period, one column per state, a published total and a footer.

    ``state_field`` and ``value_field`` name the two columns that replace the state columns when
    the table is unpivoted to the long format used in messages. ``table_class`` is the HTML class
    that identifies the table on its page.
    """

    period: str
    states: tuple[str, ...]
    total: str
    state_field: str
    value_field: str
    table_class: str

    @property
    def measures(self) -> tuple[str, ...]:
        return (*self.states, self.total)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.period, *self.measures)

    @property
    def key(self) -> tuple[str, str]:
        """The primary key of the keyed table."""
        return (SOURCE_KEY, self.period)

    @property
    def record_fields(self) -> tuple[str, str, str, str]:
        """The fields of a long-format record, in payload order."""
        return (self.period, self.state_field, self.value_field, self.total)

    @property
    def schema(self) -> StructType:
        """The fixed all-string schema. Numeric values are cast only after cleaning."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` string" for name in self.columns)


# Column names, message fields and HTML class of the published deforestation tables.
AMAZON = Layout(
    period="ano",
    states=(
        "acre",
        "amazonas",
        "amapa",
        "maranhao",
        "mato_grosso",
        "para",
        "rondonia",
        "roraima",
        "tocantins",
    ),
    total="area_total",
    state_field="estado",
    value_field="valor_estado",
    table_class="plain mceItemTable",
)
