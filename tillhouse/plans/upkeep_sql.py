"""DuckDB SQL equivalents of the ``upkeep`` plans."""

from tillhouse.model import SILVER_SCHEMA
from tillhouse.plans.shared_sql import ARRIVAL_ORDER_DESC, MERGE_CTES, total

PURGE_OLD_VERSIONS = f"""
WITH {MERGE_CTES},
versions AS (
  SELECT (row_number() OVER (ORDER BY batch_no))::INT AS version_no, batch_no AS night,
         max(ingestion_time) AS dated
  FROM bronze_transactions GROUP BY batch_no
  UNION ALL SELECT 0, NULL, NULL),
kept AS (
  SELECT * FROM versions
  QUALIFY coalesce(lead(dated) OVER (ORDER BY version_no)
                   >= first(dated) OVER (ORDER BY version_no DESC) - INTERVAL 168 HOURS, true)),
states AS (
  SELECT version_no, amount FROM kept JOIN (
    SELECT transaction_id, price AS amount, batch_no, file_arrival_time, file_name, line_no
    FROM valid
    UNION ALL BY NAME SELECT transaction_id, amount FROM silver_transactions
  ) ON batch_no ISNULL OR batch_no <= night
  QUALIFY row_number() OVER (PARTITION BY version_no, transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
SELECT version_no, count(amount) AS row_count, {total("amount")} AS total_amount
FROM kept LEFT JOIN states USING (version_no) GROUP BY version_no
"""


def _column_statistics(name: str, type_name: str) -> str:
    def cast_to_string(expr: str) -> str:
        if type_name == "timestamp":
            return f"strftime(timezone('UTC', {expr}), '%Y-%m-%d %H:%M:%S.%f')"
        return f"{expr}::VARCHAR"

    length_expr = f"length({name})" if type_name == "string" else "NULL::INT"
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count, {cast_to_string(f"min({name})")} AS min_value,
       {cast_to_string(f"max({name})")} AS max_value, avg({length_expr}) AS avg_length,
       max({length_expr})::INT AS max_length
FROM silver_transactions"""


SILVER_COLUMN_STATS = " UNION ALL ".join(
    _column_statistics(column.name, column.dataType.typeName())
    for column in SILVER_SCHEMA
)
