"""DuckDB SQL equivalents of the ``feeds`` plans."""

from tillhouse.plans.shared_sql import MERGE_CTES, SOURCE_COLUMNS, total

STREAM_BRONZE_INCREMENTS = f"""
WITH runs AS (
  SELECT batch_no, count(*) AS rows_read, {total("price")} AS price_read
  FROM bronze_transactions GROUP BY batch_no
  UNION ALL SELECT NULL, 0, 0)
SELECT (row_number() OVER in_order)::INT AS run_no, rows_read, price_read,
       (sum(rows_read) OVER in_order)::BIGINT AS rows_to_date
FROM runs WINDOW in_order AS (ORDER BY batch_no NULLS LAST)
"""

FEED_AFTER_BRONZE_PURGE = f"""
SELECT reader, if(batch_no <= read_before, 'before', 'after') AS phase, batch_no,
       count(*) AS rows_read, count(transaction_id) AS keyed_rows, {total("price")} AS price_read
FROM bronze_transactions,
     (VALUES ('lagging', 3), ('current', 8), ('new', NULL)) AS readers(reader, read_before)
GROUP BY reader, phase, batch_no
"""

STREAM_HIGH_VALUE_ALERTS = f"""
WITH {MERGE_CTES}
SELECT transaction_id, customer_id AS user_id, price AS amount, payment, batch_no
FROM valid WHERE price > 19
QUALIFY row_number() OVER (
  PARTITION BY transaction_id ORDER BY batch_no, file_arrival_time, file_name, line_no) = 1
"""

STREAM_DROP_RESENDS = f"""
WITH {MERGE_CTES} SELECT {SOURCE_COLUMNS}, min(batch_no) AS first_batch_no FROM valid GROUP BY ALL
"""
