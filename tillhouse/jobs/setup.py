"""Initialize a warehouse, sync its catalog entries, and import existing tables."""

from pyspark.sql import DataFrame

from tillhouse.sources.catalog import Database
from tillhouse.sources.versions import Commit
from tillhouse.warehouse import Warehouse

BRONZE_TABLE = "bronze_transactions"
SILVER_TABLE = "silver_transactions"
GOLD_TABLE = "gold_kpi_metrics"


def get_database(warehouse: Warehouse) -> Database | None:
    """Return the warehouse's catalog database, or None if none is configured."""
    name = warehouse.settings.database
    return Database(warehouse.spark, name) if name else None


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create the landing directory, database and typed tables if they do not exist."""
    storage = warehouse.landing.storage
    storage.make_folder(storage.root)
    if database := get_database(warehouse):
        location = storage.qualified(warehouse.path("database"))
        database.create(
            location, f"Card transactions ({warehouse.settings.environment})"
        )
        if not all(map(database.has, (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE))):
            sync_catalog(warehouse)


def sync_catalog(warehouse: Warehouse) -> None:
    """Update the catalog entries to point at each layer's current data."""
    if database := get_database(warehouse):
        database.register_batches(BRONZE_TABLE, warehouse.bronze)
        database.register_current_rows(SILVER_TABLE, warehouse.silver)
        database.register_current_rows(GOLD_TABLE, warehouse.gold)


def adopt(
    warehouse: Warehouse,
    silver: DataFrame | None = None,
    bronze: DataFrame | None = None,
    processed_files: DataFrame | None = None,
) -> None:
    """Import another system's tables into a warehouse. Previously imported data is unchanged.

    Args:
        silver: the source system's current transactions.
        bronze: ingested rows not yet merged into ``silver``.
        processed_files: ``file_name`` and ``processed_at`` of files that must not be reloaded.
    """
    if silver is not None and warehouse.silver.latest() is None:
        warehouse.silver.replace(silver, Commit("adopt"))
    if bronze is not None:
        warehouse.bronze.append_all(bronze)
    if processed_files is not None and not warehouse.ledger.batches():
        warehouse.ledger.append(
            processed_files, max(warehouse.bronze.batches(), default=0)
        )
