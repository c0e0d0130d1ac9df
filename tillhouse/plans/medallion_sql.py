"""DuckDB SQL equivalents of the ``medallion`` plans."""

from tillhouse.plans.shared_sql import (
    GOLD_COLUMNS,
    ARRIVAL_ORDER_DESC,
    LOAD_CTES,
    MERGE_CTES,
    REPLAY_TIME,
    total,
)

MEDALLION_RUN = f"""
WITH {LOAD_CTES},
silver AS (
  SELECT price AS amount, 1 AS processed_flag, {REPLAY_TIME} AS processed_time FROM loaded
  WHERE transaction_id NOTNULL AND price NOTNULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
SELECT {GOLD_COLUMNS} FROM silver GROUP BY processed_flag
"""

SCHEDULED_ALERT_ROWS = f"""
WITH {LOAD_CTES},
silver AS (
  SELECT run, transaction_id, customer_id, price, payment
  FROM (SELECT DISTINCT batch_no AS run FROM landing_files) JOIN loaded ON batch_no <= run
  WHERE transaction_id NOTNULL AND price NOTNULL
  QUALIFY row_number() OVER (PARTITION BY run, transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
SELECT run AS batch_no, transaction_id, customer_id AS user_id, price AS amount, payment,
       count(*) OVER (PARTITION BY run) AS anomaly_count
FROM silver WHERE price > 19
"""

MEDALLION_CATCH_UP = f"""
WITH {LOAD_CTES}, {MERGE_CTES},
landed AS (
  SELECT transaction_id, price AS amount, file_name
  FROM loaded ANTI JOIN processed_files USING (file_name)
  WHERE transaction_id NOTNULL AND price NOTNULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
SELECT * FROM landed
UNION ALL SELECT transaction_id, amount, file_name FROM merged ANTI JOIN landed
  USING (transaction_id)
"""

MEDALLION_RERUN = f"""
WITH {LOAD_CTES},
runs AS (SELECT DISTINCT batch_no AS run FROM landing_files),
silver AS (
  SELECT run, price FROM runs JOIN loaded ON batch_no <= run
  WHERE transaction_id NOTNULL AND price NOTNULL
  QUALIFY row_number() OVER (PARTITION BY run, transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
SELECT run AS batch_no, attempt,
       (SELECT count(*) FROM headers h WHERE h.batch_no = run AND attempt = 1) AS new_files,
       (SELECT count(*) FROM loaded l WHERE l.batch_no <= run) AS bronze_rows,
       (SELECT count(*) FROM silver s WHERE s.run = r.run) AS silver_rows,
       (SELECT {total("price")} FROM silver s WHERE s.run = r.run) AS total_amount
FROM (SELECT run, unnest([1, 2]) AS attempt FROM runs) r
"""

SETUP_WAREHOUSE = f"""
WITH columns AS (
  SELECT 'silver_transactions' AS table_name, row_number() OVER () AS column_no, column_name,
         column_type, (SELECT count(*) FROM silver_transactions) AS row_count
  FROM (DESCRIBE SELECT * FROM silver_transactions)
  UNION ALL
  SELECT 'gold_kpi_metrics', row_number() OVER (), column_name, column_type, 0
  FROM (DESCRIBE SELECT {GOLD_COLUMNS} FROM silver_transactions GROUP BY processed_flag))
SELECT table_name, column_no::INT AS column_no, column_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(column_type) END AS data_type,
       row_count
FROM columns
"""

# Round the total and mean of ``n`` amounts to cents; ``units`` is their sum in ten-thousandths.
_ROUND_HALF_EVEN = """list_transform([100, 100 * nullif(n, 0)], lambda d:
  sign(units) * (abs(units) // d + (2 * (abs(units) % d) + abs(units) // d % 2 > d)::INT))"""

WAREHOUSE_STATUS = f"""
WITH silver AS (
  SELECT count(*) AS n, max(processed_time) AS freshness, (sum(amount) * 10000)::HUGEINT AS units,
         count(*) FILTER (amount > 19) AS high
  FROM silver_transactions),
cents AS (SELECT *, {_ROUND_HALF_EVEN} AS halves_to_even FROM silver)
SELECT (SELECT count(*) FROM processed_files) AS processed_file_count,
       (SELECT max(processed_at) FROM processed_files) AS last_file_processed_at,
       (SELECT count(*) FROM bronze_transactions) AS bronze_rows, n AS silver_rows,
       freshness AS latest_data_freshness, halves_to_even[1] / 100 AS total_transaction_value,
       halves_to_even[2] / 100 AS avg_transaction_value, high AS anomalous_high_value_count
FROM cents
"""

SILVER_PREVIEW = """
SELECT transaction_id, user_id, amount, transaction_time, payment, processed_time
FROM silver_transactions ORDER BY transaction_id LIMIT 5
"""

STORED_GOLD_STATUS = f"""
WITH {MERGE_CTES},
gold AS (
  SELECT stage_no, processed_flag, count(*) AS n, max(processed_time) AS freshness,
         (sum(amount) * 10000)::HUGEINT AS units, count(*) FILTER (amount > 19) AS high
  FROM (SELECT unnest([1, 2]) AS stage_no, * FROM silver_transactions
        UNION ALL SELECT 3, * FROM merged)
  GROUP BY ALL),
cents AS (SELECT *, {_ROUND_HALF_EVEN} AS halves_to_even FROM gold)
SELECT stage_no, processed_flag, n AS total_records_processed, freshness AS latest_data_freshness,
       halves_to_even[1] / 100 AS total_transaction_value,
       halves_to_even[2] / 100 AS avg_transaction_value, high AS anomalous_high_value_count,
       if(stage_no = 1, (SELECT count(*) FROM silver_transactions), (SELECT count(*) FROM merged))
         AS silver_rows,
       stage_no = 2 AND EXISTS (FROM valid) AS gold_stale
FROM cents
"""
