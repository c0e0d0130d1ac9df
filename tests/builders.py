"""Helpers for building and inspecting small test tables and files. All values are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from os import utime
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillhouse import Warehouse
from tillhouse.clock import fixed_clock
from tillhouse.model import BRONZE_SCHEMA, SILVER_SCHEMA

NOW = datetime(2024, 5, 1, tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame; missing columns are null and decimal columns accept plain numbers."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_rows, to_arrow_schema(schema)), schema
    )


def columns(spark: SparkSession, **values: Iterable) -> DataFrame:
    """Build a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in values.items()})
    )


def make_bronze_row(
    batch_no: int, transaction_id: int | None, price: float | None, **overrides
) -> dict:
    """Build a Bronze row; ``make_bronze_df`` assigns the line numbers."""
    lineage = {
        "file_name": f"{batch_no}.csv",
        "file_arrival_time": NOW,
        "ingestion_time": NOW,
    }
    return (
        {
            "batch_no": batch_no,
            "transaction_id": transaction_id,
            "price": price,
        }
        | lineage
        | overrides
    )


def make_bronze_df(spark: SparkSession, *rows: dict | tuple) -> DataFrame:
    """Build a Bronze DataFrame from ``make_bronze_row`` results or arguments, in arrival order."""
    records = (row if isinstance(row, dict) else make_bronze_row(*row) for row in rows)
    return make_df(
        spark, BRONZE_SCHEMA, ({"line_no": n} | row for n, row in enumerate(records, 1))
    )


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a Silver DataFrame from partial rows; ids default to the zero-based row index."""
    timestamps = dict.fromkeys(
        ("ingestion_time", "file_arrival_time", "processed_time"), NOW
    )
    defaults = timestamps | {"file_name": "stored.csv", "processed_flag": 1}
    return make_df(
        spark,
        SILVER_SCHEMA,
        (defaults | {"transaction_id": n} | r for n, r in enumerate(rows)),
    )


def write_landing_file(
    warehouse: Warehouse, name: str, content: str | bytes, arrival_time: datetime = NOW
) -> None:
    """Write a file to the landing directory, with ``arrival_time`` as its modification time."""
    path = Path(warehouse.path("landing")) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    utime(path, (arrival_time.timestamp(), arrival_time.timestamp()))


def reopen_warehouse(
    warehouse: Warehouse, now: datetime = NOW, **settings
) -> Warehouse:
    """Return a new instance of the same warehouse to simulate a later run."""
    return Warehouse(
        warehouse.spark, replace(warehouse.settings, **settings), fixed_clock(now)
    )


def collect_sorted_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (or all) as sorted tuples, nulls last, with tz-aware timestamps."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns), strict=True))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Return ``rows`` sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_amounts_by_id(silver_df: DataFrame) -> dict[int, Decimal]:
    """Return amounts keyed by transaction id, asserting that the ids are unique."""
    pairs = collect_sorted_rows(silver_df, "transaction_id", "amount")
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def count_resolved_paths(directory: str | Path) -> list[int]:
    """Count the CSV paths Spark resolved for each micro-batch checkpointed under ``directory``.

    A path with a glob character resolves to all paths of its micro-batch.
    """
    counts = []
    for log in sorted(Path(directory).rglob("sources/0/[0-9]*")):
        paths = [
            unquote(json.loads(line)["path"])
            for line in log.read_text().splitlines()[1:]
        ]
        if any(path.endswith(".csv") for path in paths):
            counts.append(
                sum(len(paths) if set(path) & set("[]{}*?\\") else 1 for path in paths)
            )
    return counts


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan of ``df``."""
    df.explain("formatted")
    return capsys.readouterr().out


def find_shuffled_folders(df: DataFrame) -> set[str]:
    """Return the Parquet directories whose scans feed an exchange in the plan of ``df``."""

    def walk_plan(node, under_exchange: bool) -> Iterator[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan(), under_exchange)
        elif under_exchange and node.nodeName().startswith("Scan parquet"):
            yield from (
                file.rpartition("/")[0] for file in node.relation().inputFiles()
            )
        for child in map(node.children().apply, range(node.children().size())):
            yield from walk_plan(
                child, under_exchange or node.nodeName().endswith("Exchange")
            )

    return set(walk_plan(df._jdf.queryExecution().executedPlan(), False))
