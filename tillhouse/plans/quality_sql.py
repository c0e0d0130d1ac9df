"""DuckDB SQL equivalents of the ``quality`` plans."""

from tillhouse.plans.shared_sql import (
    ARRIVAL_ORDER_DESC,
    MERGE_CTES,
    try_cast_timestamp,
    total,
)

BATCH_HISTORY = f"""
SELECT batch_no, max(ingestion_time) AS loaded_at, count(DISTINCT file_name) AS file_count,
       count(*) AS row_count, count(*) - count(amount) AS invalid_rows,
       count(rescued_data) AS rescued_rows, {total("amount")} AS total_amount,
       max(amount) AS max_amount, count(*) FILTER (amount > 19) AS high_value_rows
FROM (SELECT *, CASE WHEN transaction_id NOTNULL THEN price END AS amount FROM bronze_transactions)
GROUP BY batch_no
"""

BATCH_AMOUNT_DRIFT = f"""
WITH {MERGE_CTES},
samples AS (
  SELECT batch_no, price AS x, 1 AS incoming FROM valid
  UNION ALL SELECT batch_no, amount, 0 FROM silver_transactions, (SELECT DISTINCT batch_no
  FROM valid)),
shares AS (
  SELECT *, sum(incoming) OVER up_to / sum(incoming) OVER batch
            - sum(1 - incoming) OVER up_to / nullif(sum(1 - incoming) OVER batch, 0) AS gap
  FROM samples
  WINDOW batch AS (PARTITION BY batch_no), up_to AS (PARTITION BY batch_no ORDER BY x))
SELECT batch_no, sum(incoming)::BIGINT AS valid_rows, max(abs(gap)) AS distance,
       count(*) FILTER (incoming = 1 AND x > 19) / sum(incoming) AS high_value_share
FROM shares GROUP BY batch_no
"""

ARRIVAL_DELAY_BY_BATCH = f"""
WITH delays AS (
  SELECT batch_no,
         floor((epoch_us(ingestion_time)
                - epoch_us({try_cast_timestamp("transactional_date")})) / 1e6)::BIGINT
           AS delay
  FROM bronze_transactions),
ranked AS (
  SELECT *, 100 * count(delay) OVER (PARTITION BY batch_no ORDER BY delay) AS hundred_ranks,
         count(delay) OVER (PARTITION BY batch_no) AS n
  FROM delays)
SELECT batch_no, count(*) - count(delay) AS undated_rows, count(delay) AS dated_rows,
       count(*) FILTER (delay < 0) AS future_rows, count(*) FILTER (delay > 86400) AS late_rows,
       min(delay) FILTER (hundred_ranks >= 50 * n) AS p50_delay,
       min(delay) FILTER (hundred_ranks >= 99 * n) AS p99_delay, max(delay) AS max_delay
FROM ranked GROUP BY batch_no
"""

RECONCILE_BRONZE_TO_SILVER = f"""
WITH fates AS (
  SELECT file_name, price, CASE
    WHEN transaction_id ISNULL OR price ISNULL THEN 'rejected'
    WHEN row_number() OVER (PARTITION BY transaction_id, price ISNULL ORDER BY {ARRIVAL_ORDER_DESC}) = 1
      THEN 'current' ELSE 'superseded' END AS fate
  FROM bronze_transactions)
SELECT file_name, count(*) AS row_count, count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'current') AS current_rows,
       {total("price", "fate = 'rejected'")} AS rejected_amount,
       {total("price", "fate = 'superseded'")} AS superseded_amount,
       {total("price", "fate = 'current'")} AS current_amount
FROM fates GROUP BY file_name
"""

CHECK_EXACTLY_ONCE = """
SELECT * FROM (
  SELECT file_name, count(*) AS row_count, count(DISTINCT batch_no) AS load_count,
         count(*) - count(DISTINCT line_no) AS surplus_rows, count(processed_at) > 0 AS recorded
  FROM bronze_transactions LEFT JOIN processed_files USING (file_name) GROUP BY file_name)
WHERE load_count > 1 OR surplus_rows > 0 OR NOT recorded
"""

TRANSACTION_ID_GAPS = f"""
WITH {MERGE_CTES},
gaps AS (
  SELECT transaction_id AS below, lead(transaction_id) OVER (ORDER BY transaction_id) AS above
  FROM merged QUALIFY above - 1 > below)
SELECT below + 1 AS first_missing_id, above - 1 AS last_missing_id,
       above - 1 - below AS missing_count, count(DISTINCT transaction_id) AS rejected_ids
FROM gaps LEFT JOIN bronze_transactions ON transaction_id > below AND transaction_id < above
GROUP BY below, above
"""
