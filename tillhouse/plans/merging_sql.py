"""DuckDB SQL equivalents of the ``merging`` plans."""

from tillhouse.plans.shared_sql import (
    CHANGE_FEED_CTES,
    ARRIVAL_ORDER_DESC,
    MERGE_CTES,
    SOURCE_COLUMNS,
    money,
    try_cast_integer,
)

REJECT_INVALID_ROWS = """
SELECT batch_no, file_name, line_no, transaction_id, price, rescued_data,
       CASE WHEN price NOTNULL THEN 'no_id' WHEN transaction_id NOTNULL THEN 'no_amount'
            ELSE 'no_id_no_amount' END AS reason
FROM bronze_transactions WHERE transaction_id ISNULL OR price ISNULL
"""

DEDUP_LAST_ARRIVAL = f"""
WITH {MERGE_CTES}
SELECT {SOURCE_COLUMNS}, batch_no, file_name, line_no, duplicates_dropped
FROM winners
JOIN (SELECT transaction_id, count(*) - 1 AS duplicates_dropped FROM valid GROUP BY ALL)
  USING (transaction_id)
"""

SILVER_MERGE_STREAM = f"WITH {MERGE_CTES} SELECT * FROM merged"

UPSERT_EVOLVING = f"""
WITH {MERGE_CTES}
SELECT transaction_id, user_id, amount, m.payment, m.file_name, channel, remark
FROM merged m LEFT JOIN winners USING (transaction_id)
"""

LATE_CORRECTIONS = f"""
WITH {MERGE_CTES}
SELECT transaction_id, s.amount AS old_amount, m.amount AS new_amount,
       s.transaction_time AS old_time, m.transaction_time AS new_time,
       coalesce(new_time < old_time, false) AS backdated, m.file_name
FROM silver_transactions s JOIN merged m USING (transaction_id)
SEMI JOIN winners USING (transaction_id)
"""

MERGE_SECOND_FEED = f"""
WITH typed AS (
  SELECT {try_cast_integer("transaction_id")} AS transaction_id, {try_cast_integer("customer_id")} AS user_id,
         {money("coalesce(nullif(amount, ''), price)")} AS amount, nullif(payment, '') AS payment,
         nullif(credit_card, '') AS credit_card, {try_cast_integer("quantity", "INT")} AS quantity, file_name,
         line_no
  FROM raw_transactions),
winners AS (
  SELECT * EXCLUDE (line_no) FROM typed WHERE transaction_id NOTNULL AND amount NOTNULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT transaction_id, user_id, amount, payment, credit_card, quantity, file_name
FROM silver_transactions ANTI JOIN winners USING (transaction_id)
"""

REPLAY_RESCUED_PRICES = rf"""
WITH {MERGE_CTES},
rescued AS (
  SELECT *, CASE WHEN price ISNULL AND try(json_type(rescued_data, '$.price')) = 'VARCHAR'
                 THEN json_extract_string(rescued_data, '$.price') END AS raw_price,
         replace(regexp_replace(raw_price, '^\$', ''), ',', '.') AS cleaned,
         CASE WHEN NOT contains(cleaned, ' ') THEN {money("cleaned")} END AS repaired_amount
  FROM bronze_transactions WHERE transaction_id NOTNULL),
last_words AS (
  SELECT * FROM rescued WHERE coalesce(price, repaired_amount) NOTNULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
SELECT transaction_id, r.file_name, raw_price, repaired_amount, m.amount AS previous_amount
FROM last_words r LEFT JOIN merged m USING (transaction_id) WHERE price ISNULL
"""

CLASSIFY_CHANGES = f"""
WITH {MERGE_CTES}
SELECT transaction_id, if(amount ISNULL, 'insert', 'update') AS change_type, amount AS old_amount,
       price AS new_amount
FROM winners LEFT JOIN silver_transactions USING (transaction_id)
"""

MERGE_AUDIT = f"""
WITH {CHANGE_FEED_CTES},
taken AS (
  SELECT batch_no, count(*) AS input_rows,
         count(*) FILTER (transaction_id ISNULL OR price ISNULL) AS null_dropped
  FROM bronze_transactions GROUP BY batch_no)
SELECT batch_no, input_rows, null_dropped,
       input_rows - null_dropped - count(new_amount) AS duplicates_dropped,
       count(old_amount) AS updates, count(new_amount) - count(old_amount) AS inserts,
       count(new_amount) AS total_silver_rows
FROM taken LEFT JOIN feed USING (batch_no) GROUP BY batch_no, input_rows, null_dropped
"""

SILVER_CHANGE_FEED = f"""
WITH {CHANGE_FEED_CTES}
SELECT transaction_id, batch_no, if(old_amount ISNULL, 'insert', 'update') AS change_type,
       old_amount, new_amount, file_name, replaced_in_batch
FROM feed
"""

SILVER_COLUMN_DIFF = f"WITH {MERGE_CTES}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) FILTER (s.{name} IS NOT DISTINCT FROM m.{name})
  AS unchanged,
       count(*) FILTER (s.{name} <> m.{name}) AS changed,
       count(*) FILTER (s.{name} NOTNULL AND m.{name} ISNULL) AS cleared,
       count(*) FILTER (s.{name} ISNULL AND m.{name} NOTNULL) AS filled
FROM silver_transactions s JOIN merged m USING (transaction_id)
SEMI JOIN winners USING (transaction_id)"""
    for name in "user_id amount product_id payment credit_card loyalty_card cost quantity".split()
)
