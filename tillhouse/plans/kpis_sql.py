"""DuckDB SQL equivalents of the ``kpis`` plans."""

from tillhouse.plans.shared_sql import (
    GOLD_COLUMNS,
    KPI_COLUMNS,
    ARRIVAL_ORDER_DESC,
    MERGE_CTES,
    total,
    utc_day,
)

GOLD_REFRESH = (
    f"WITH {MERGE_CTES} SELECT {GOLD_COLUMNS} FROM merged GROUP BY processed_flag"
)

GOLD_KPI_STREAM = (
    f"SELECT {GOLD_COLUMNS} FROM silver_transactions GROUP BY processed_flag"
)

STREAM_HOURLY_KPIS = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transaction_time))) AS hour_start, {KPI_COLUMNS}
FROM silver_transactions WHERE transaction_time NOTNULL GROUP BY hour_start
"""

STREAM_CORRECTED_KPIS = f"""
WITH {MERGE_CTES}
SELECT payment, {KPI_COLUMNS} FROM (SELECT payment, price AS amount FROM winners) GROUP BY payment
"""

GOLD_KPI_HISTORY = f"""
WITH {MERGE_CTES},
nights AS (SELECT DISTINCT batch_no AS night FROM bronze_transactions),
states AS (
  SELECT night, amount FROM nights JOIN (
    SELECT transaction_id, price AS amount, batch_no, file_arrival_time, file_name, line_no
    FROM valid
    UNION ALL BY NAME SELECT transaction_id, amount FROM silver_transactions
  ) ON coalesce(batch_no <= night, true)
  QUALIFY row_number() OVER (PARTITION BY night, transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
SELECT night AS batch_no, count(amount) AS total_records_processed,
       sum(amount)::DOUBLE AS total_transaction_value, avg(amount) AS avg_transaction_value,
       count(*) FILTER (amount > 19) AS anomalous_high_value_count
FROM nights LEFT JOIN states USING (night) GROUP BY night
"""

KPI_ROLLUP = f"""
WITH days AS (SELECT *, {utc_day("transaction_time")} AS event_day FROM silver_transactions)
SELECT 'day_payment' AS level, event_day, payment, {KPI_COLUMNS} FROM days GROUP BY event_day, payment
UNION ALL SELECT 'day', event_day, NULL, {KPI_COLUMNS} FROM days GROUP BY event_day
UNION ALL SELECT 'all', NULL, NULL, {KPI_COLUMNS} FROM days HAVING count(*) > 0
"""

CUSTOMER_KPIS = f"""
SELECT user_id, {KPI_COLUMNS}, max(processed_time) AS latest_data_freshness,
       first(transaction_id ORDER BY amount DESC, transaction_id) AS largest_transaction_id,
       max(amount) AS largest_amount
FROM silver_transactions GROUP BY user_id
"""

RESTATE_DAILY_KPIS = f"""
WITH {MERGE_CTES}
SELECT {utc_day("transaction_time")} AS event_day, count(*) FILTER (is_old) AS old_count,
       count(*) FILTER (NOT is_old) AS new_count, {total("amount", "is_old")} AS old_amount,
       {total("amount", "NOT is_old")} AS new_amount
FROM (SELECT *, true AS is_old FROM silver_transactions UNION ALL SELECT *, false FROM merged)
GROUP BY event_day HAVING old_count <> new_count OR old_amount <> new_amount
"""
