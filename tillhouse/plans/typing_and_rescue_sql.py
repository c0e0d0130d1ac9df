"""DuckDB SQL equivalents of the ``typing_and_rescue`` plans."""

from tillhouse.plans.shared_sql import (
    REPLAY_TIME,
    try_cast_timestamp,
    is_bigint,
    is_number,
    money,
    try_cast_integer,
)


def _unpivot_sql(table: str) -> str:
    # Add an all-null row so every column appears in the output, even for an empty table.
    return f"""SELECT '{table}' AS table_name, *
      FROM (FROM {table} UNION ALL BY NAME SELECT NULL AS line_no)
      UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no))))"""


def _as_json(table: str) -> str:
    # Merging into an empty JSON object drops null fields.
    return f"""SELECT '{table}' AS table_name, file_name, line_no,
      json_merge_patch('{{}}', to_json(struct_pack(*COLUMNS(* EXCLUDE (file_name, line_no)))))
        ::VARCHAR AS rescued_data FROM {table}"""


INFER_COLUMN_TYPES = f"""
WITH counts AS (
  SELECT table_name, column_name, count(*) FILTER (text <> '') AS value_count,
         count(*) FILTER ({is_bigint("text")}) AS bigint_count,
         count(*) FILTER ({is_number("text")}) AS number_count
  FROM ({_unpivot_sql("raw_transactions")} UNION ALL {_unpivot_sql("invoice_rows")}) GROUP BY ALL)
SELECT table_name, column_name,
       CASE WHEN column_name = 'credit_card' OR value_count = 0 THEN 'string'
            WHEN bigint_count = value_count THEN 'bigint'
            WHEN number_count = value_count THEN 'double' ELSE 'string' END AS data_type,
       value_count, bigint_count, number_count
FROM counts
"""

RESCUE_MISFIT_VALUES = f"""
SELECT file_name, line_no, column_name, text AS raw_value FROM ({_unpivot_sql("raw_transactions")})
WHERE text <> '' AND CASE
  WHEN column_name IN ('transaction_id', 'customer_id') THEN {try_cast_integer("text")} ISNULL
  WHEN column_name = 'quantity' THEN {try_cast_integer("text", "INT")} ISNULL
  WHEN column_name IN ('cost', 'price', 'amount') THEN {money("text")} ISNULL END
"""

RESCUE_KEYLESS_ROWS = f"""
{_as_json("raw_transactions")} WHERE coalesce(transaction_id, '') = ''
UNION ALL {_as_json("invoice_rows")}
"""

RESCUED_DATA_SUMMARY = """
SELECT batch_no, field_name, count(*) AS row_count,
       count(*) FILTER (transaction_id ISNULL) AS keyless_rows,
       count(DISTINCT file_name) AS file_count
FROM (SELECT *, unnest(CASE WHEN try(json_type(rescued_data)) = 'OBJECT'
                            THEN list_distinct(json_keys(rescued_data))
                            ELSE ['(unreadable)'] END) AS field_name
      FROM bronze_transactions WHERE rescued_data NOTNULL)
GROUP BY ALL
"""

UNION_SOURCES_BY_NAME = """
SELECT * FROM raw_transactions UNION ALL BY NAME SELECT * FROM invoice_rows
"""

MAP_SOURCE_COLUMNS = """
SELECT file_name, line_no, customer_id AS user_id, transactional_date AS transaction_time, amount,
       price, coalesce(nullif(amount, ''), price) AS coalesced_amount
FROM raw_transactions
"""

CONFORM_TO_SILVER = f"""
SELECT {try_cast_integer("transaction_id")} AS transaction_id, {try_cast_integer("customer_id")} AS user_id,
       {money("amount")} AS amount, {try_cast_timestamp("transactional_date")} AS transaction_time,
       NULL::TIMESTAMPTZ AS ingestion_time, file_name, NULL::TIMESTAMPTZ AS file_arrival_time,
       {REPLAY_TIME} AS processed_time, 1 AS processed_flag, nullif(product_id, '') AS product_id,
       nullif(payment, '') AS payment, nullif(credit_card, '') AS credit_card,
       nullif(loyalty_card, '') AS loyalty_card, {money("cost")} AS cost,
       {try_cast_integer("quantity", "INT")} AS quantity, line_no
FROM raw_transactions
"""

PARSE_EVENT_TIME = f"""
SELECT transactional_date, {try_cast_timestamp("transactional_date")} AS transaction_time,
       CASE WHEN transaction_time ISNULL THEN 'unreadable'
            WHEN contains(transactional_date, '/') THEN 'month_first' ELSE 'iso' END AS date_form,
       count(*) AS row_count
FROM bronze_transactions WHERE transactional_date NOTNULL GROUP BY transactional_date
"""
