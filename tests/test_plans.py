"""Compare each built-in query with its reference SQL on the sample and edge-case exports."""

from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import pytest

from tests.comparison import assert_matches_sql
from tillhouse import plans
from tillhouse.plans import ingestion, ingestion_sql


def _queries_with_sql():
    module_names = {module.name for module in iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = import_module(f"{plans.__name__}.{name}")
        for attr_name, sql in vars(
            import_module(f"{plans.__name__}.{name}_sql")
        ).items():
            query = getattr(query_module, attr_name.lower(), None)
            if attr_name.isupper() and callable(query):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_bronze_ingest_matches_reference_sql(spark, data_dir):
    bronze_df = ingestion.bronze_ingest(spark, data_dir)
    assert_matches_sql(
        bronze_df.drop("rescued_data"), ingestion_sql.BRONZE_RECORDS, data_dir
    )
    assert bronze_df.filter("transaction_id IS NULL AND rescued_data IS NULL").isEmpty()


def test_dry_run_matches_reference_sql(spark, data_dir):
    report_df = ingestion.landing_dry_run(spark, data_dir).drop("rescued_rows")
    assert_matches_sql(report_df, ingestion_sql.DRY_RUN_COUNTS, data_dir)


def test_docs_list_every_query_with_reference_sql():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        case.id for case in _queries_with_sql() if f"`{case.id}`" not in docs_text
    ] == []
