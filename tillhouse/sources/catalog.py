"""Catalog registration, so that SQL users can query the layers by name.

Storage is the source of truth. Each layer has an external table ``<name>_parts`` with one partition
per directory, and a view ``<name>`` of its current rows. The view lists its partitions explicitly,
so it switches between states atomically. Registration is idempotent and never deletes data.
"""

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.names import schema_to_ddl, literal, quoted
from tillhouse.model import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    CHANGE_METADATA_SCHEMA,
    STORED_AS,
    VERSION,
)
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.versions import CHANGES, VersionedTable

_ROOT_PROPERTY = "tillhouse.root"
_STATE_PROPERTY = "tillhouse.state"


class Database:
    """A catalog database whose entries point at the warehouse's tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def qualified(self, table_name: str) -> str:
        """Return the quoted, database-qualified identifier for ``table_name``."""
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def create(self, location: str, comment: str) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} "
            f"COMMENT {literal(comment)} LOCATION {literal(location)}"
        )

    def has(self, name: str) -> bool:
        """Return whether a table or view called ``name`` exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def register_batches(self, name: str, table: BatchTable) -> None:
        """Register all rows of an append-only table."""
        self._register(name, table, table.schema(), "", "parts")

    def register_current_rows(self, name: str, table: VersionedTable) -> None:
        """Register the current version of ``table``, including its bucket spec if it has one."""
        merge_on_read_sql = f"""
            parts AS stored LEFT ANTI JOIN parts AS later
              ON stored.{table.key} = later.{table.key}
             AND coalesce(stored.{VERSION}, -1) < later.{VERSION}
             AND later.{STORED_AS} LIKE '{CHANGES}%' AND later.{CHANGE_TYPE} != '{INSERT}'
            WHERE {CHANGE_TYPE} IS DISTINCT FROM '{DELETE}'"""
        storage_schema = StructType(
            table.schema().fields + CHANGE_METADATA_SCHEMA.fields
        )
        bucket_clause = table.buckets.clause() if table.buckets else ""
        from_clause = merge_on_read_sql if table.pending_changes() else "parts"
        self._register(name, table, storage_schema, bucket_clause, from_clause)

    def analyze(self, name: str) -> None:
        """Compute optimizer column statistics for a table that has no pending changes."""
        parts_table = self.qualified(f"{name}_parts")
        self.spark.sql(
            f"ANALYZE TABLE {parts_table} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def _register(
        self,
        name: str,
        table: BatchTable | VersionedTable,
        storage_schema: StructType,
        bucket_clause: str,
        from_clause: str,
    ) -> None:
        storage = table.storage
        parts_table = self.qualified(f"{name}_parts")
        root = storage.qualified(storage.root)
        subdirs = (path.removeprefix(f"{storage.root}/") for path in table.folders())
        partitions = {
            re.sub("[/=]", "_", subdir): f"{root}/{subdir}" for subdir in subdirs
        }
        query = f"""
            WITH parts AS (
              SELECT * FROM {parts_table} WHERE {STORED_AS} IN ({", ".join(map(literal, partitions or [""]))}))
            SELECT {", ".join(map(quoted, table.schema().names))} FROM {from_clause}"""
        state_hash = hashlib.sha256(f"{root} {query}".encode()).hexdigest()
        if (
            self.has(name)
            and self._property(self.qualified(name), _STATE_PROPERTY) == state_hash
        ):
            return

        if self.has(f"{name}_parts") or self.has(name):
            self._widen(parts_table, root, storage_schema)
        else:
            # Start from an empty location; the data is added below as partitions.
            storage.make_folder(f"{root}/empty")
            columns_ddl = schema_to_ddl(
                StructType([*storage_schema, StructField(STORED_AS, StringType())])
            )
            self.spark.sql(
                f"CREATE TABLE {parts_table} ({columns_ddl}) USING parquet PARTITIONED BY ({STORED_AS}) "
                f"{bucket_clause} LOCATION {literal(f'{root}/empty')} "
                f"TBLPROPERTIES ('{_ROOT_PROPERTY}' = {literal(root)})"
            )
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {parts_table}").collect()
        registered = {
            row.partition.removeprefix(f"{STORED_AS}=") for row in partition_rows
        }
        if add_clauses := [
            f"{_partition_clause(p)} LOCATION {literal(partitions[p])}"
            for p in set(partitions) - registered
        ]:
            self.spark.sql(
                f"ALTER TABLE {parts_table} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"TBLPROPERTIES ('{_STATE_PROPERTY}' = '{state_hash}') AS {query}"
        )
        if stale := registered - set(partitions):
            self.spark.sql(
                f"ALTER TABLE {parts_table} DROP {', '.join(map(_partition_clause, stale))}"
            )

    def _widen(self, table_name: str, root: str, schema: StructType) -> None:
        """Verify that the catalog table belongs to ``root``, then add any missing columns."""
        registered_root = self.spark.catalog.tableExists(table_name) and self._property(
            table_name, _ROOT_PROPERTY
        )
        if registered_root != root:
            raise ValueError(
                f"{table_name} or its view does not belong to the table in {root}"
            )
        existing_columns = {
            column.lower() for column in self.spark.table(table_name).columns
        }
        new_columns = StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        )
        if new_columns.fields:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({schema_to_ddl(new_columns)})"
            )

    def _property(self, table_name: str, name: str) -> str:
        (row,) = self.spark.sql(f"SHOW TBLPROPERTIES {table_name} ('{name}')").collect()
        return row.value


def _partition_clause(part: str) -> str:
    return f"PARTITION ({STORED_AS} = {literal(part)})"
