"""Output locations for a job's files, tables, checkpoints and topic."""

import hashlib
import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clareira.execution import new_checkpoint_path, is_local
from clareira.layout import AMAZON, SOURCE_KEY, TOPIC, Layout
from clareira.sources.catalog import ensure_namespace
from clareira.sources.csv_folders import find_unidentified_files
from clareira.sources.datasets import (
    LANDING_FOLDER,
    TOPICS_FOLDER,
    has_landing_folder,
    read_dataset,
)
from clareira.sources.folders import absolute_path, glob_paths, create_marker_file
from clareira.sources.keyed_tables import CatalogTable, KeyedTable
from clareira.sources.offset_log import OffsetLog
from clareira.sources.outbox import Outbox
from clareira.sources.tables import AppendTable, BucketedTable
from clareira.sources.topics import FolderTopic, KafkaTopic, Topic

STORE_TABLE = "store"
STORE_SETTING = "spark.clareira.table.name"

# Folder with one empty marker file per table name that jobs have used for the published rows.
_STORE_REGISTRY = "store_names"

log = logging.getLogger(__name__)


class Workspace:
    """A job's output folder, the catalog namespace for its tables, and the topic it publishes to.

    Rerunning a job in the same folder resumes it: streams restart from their checkpoints, tables
    keep their rows and reports are overwritten. Without ``folder``, the job starts in a new
    folder under ``spark.checkpoint.dir``. Without ``namespace``, one is derived from the folder.
    Without ``kafka_servers``, the topic is folder-backed. A ``store_name`` like
    ``catalog.namespace.table`` puts the keyed table of published rows in a MERGE-capable catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        namespace: str | None = None,
        store_name: str | None = None,
        topic_name: str = TOPIC,
        kafka_servers: str | None = None,
    ):
        self.spark = spark
        self.folder = absolute_path(
            spark, str(folder) if folder else new_checkpoint_path(spark, "run")
        )
        if folder and self.folder.startswith("file:") and not is_local(spark):
            log.warning(
                "%s must be mounted on every machine of the cluster", self.folder
            )
        digest = hashlib.sha256(self.folder.encode()).hexdigest()
        self.namespace = namespace or f"clareira_{digest[:12]}"
        self.store_name = store_name or spark.conf.get(STORE_SETTING, STORE_TABLE)
        self.topic_name = topic_name
        self.kafka_servers = kafka_servers

    @classmethod
    def of(cls, spark: SparkSession, out: "Output") -> "Workspace":
        return out if isinstance(out, cls) else cls(spark, out)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the Parquet output ``name`` with ``df`` and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), partitionBy=list(partition_by) or None)
        log.info("wrote %s", self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def store(
        self, initial_rows: DataFrame | None = None, layout: Layout = AMAZON
    ) -> KeyedTable:
        """Open the keyed table of published rows, bucketed by the full key to avoid source skew."""
        create_marker_file(
            self.spark, self.path(f"{_STORE_REGISTRY}/{self.store_name}")
        )
        schema = f"{SOURCE_KEY} bigint, {layout.ddl}"
        return self.keyed_table(
            self.store_name, schema, layout.key, initial_rows, layout.key
        )

    def beside_store(self, name: str) -> str:
        """Return the name of an auxiliary workspace table associated with the keyed table."""
        return f"{self.store_name.replace('.', '_')}_{name}"

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        initial_rows: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open the keyed table ``name`` and seed it with ``initial_rows`` unless already seeded.

        Lookups are fastest on ``bucket_by``, which defaults to the first key column.
        """
        if "." in name:
            table = CatalogTable(self.spark, name, schema, key)
        else:
            table = BucketedTable(
                self.spark, *self._place(name), schema, key, bucket_by or key[:1]
            )
        if initial_rows is not None:
            table.seed(initial_rows)
        return table

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        """Open the append-only table ``name``, creating it if it does not exist."""
        return AppendTable(self.spark, *self._place(name), schema)

    def offset_log(
        self, name: str, schema: StructType | str, *partition_by: str
    ) -> OffsetLog:
        """Like :meth:`append_table`, for rows that are looked up by their ``msg_offset``."""
        return OffsetLog(self.spark, *self._place(name), schema, *partition_by)

    def table_folder(self, name: str) -> str:
        return self.path(f"tables/{name}")

    def topic(self, job: str, headers_schema: str) -> Topic:
        """Return the topic that ``job`` publishes to, with the given header columns."""
        if self.kafka_servers:
            return KafkaTopic(
                self.spark, headers_schema, self.kafka_servers, self.topic_name
            )
        folder = self.path(f"{TOPICS_FOLDER}/{self.topic_name}")
        return FolderTopic(self.spark, headers_schema, folder, job, self.topic_name)

    def outbox(self, job: str, headers_schema: str, key_schema: str) -> Outbox:
        """Return the outbox for ``job``: its topic and a log of sends keyed by the DDL ``key_schema``."""
        topic_name = re.sub(r"\W", "_", self.topic_name)
        table_names = (f"{job}_{topic_name}_{state}" for state in ("begun", "finished"))
        return Outbox(
            self.topic(job, headers_schema),
            *(self.append_table(name, key_schema) for name in table_names),
        )

    def landed_files(self, data_dir: str) -> DataFrame:
        """Read the ``csv_files`` of a data folder, after reporting any unidentified files."""
        self.list_unidentified_files(data_dir)
        return read_dataset(self.spark, data_dir, LANDING_FOLDER)

    def list_unidentified_files(self, data_dir: str) -> None:
        if has_landing_folder(self.spark, data_dir):
            unidentified_files = find_unidentified_files(
                self.spark, f"{data_dir}/{LANDING_FOLDER}"
            )
            if count := self.save(unidentified_files, "unidentified_files").count():
                log.warning(
                    "%d landed files are not named <source>.csv and were not read",
                    count,
                )

    def _place(self, name: str) -> tuple[str, str]:
        ensure_namespace(self.spark, self.namespace, self.path("tables"))
        return f"{self.namespace}.{name}", self.table_folder(name)


OutputTarget = Workspace | str | None


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyed table that load jobs wrote to ``data_dir``, falling back to ``stored_rows``.

    If there are several tables, ``spark.clareira.table.name`` must select one.
    """
    store_names = [
        path[-1] for path in glob_paths(spark, f"{data_dir}/{_STORE_REGISTRY}", "*")
    ]
    if not store_names:
        return read_dataset(spark, data_dir, "stored_rows")
    selected_name = spark.conf.get(
        STORE_SETTING, store_names[0] if len(store_names) == 1 else None
    )
    if selected_name not in store_names:
        raise ValueError(
            f"set {STORE_SETTING} to a table of {data_dir}: {', '.join(store_names)}"
        )
    return Workspace(spark, data_dir, store_name=selected_name).store().read()
