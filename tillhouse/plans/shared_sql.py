"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

REPLAY_TIME = "TIMESTAMPTZ '2024-03-18 00:00:00+00'"

ARRIVAL_ORDER_DESC = (
    "batch_no DESC, file_arrival_time DESC, file_name DESC, line_no DESC"
)

SOURCE_COLUMNS = (
    "transaction_id, transactional_date, product_id, customer_id, payment, credit_card, "
    "loyalty_card, cost, quantity, price"
)
SOURCE_NAMES = "[" + ", ".join(f"'{name}'" for name in SOURCE_COLUMNS.split(", ")) + "]"

KPI_COLUMNS = """count(*) AS total_records_processed, sum(amount)::DOUBLE AS total_transaction_value,
       avg(amount) AS avg_transaction_value,
       count(*) FILTER (amount > 19) AS anomalous_high_value_count"""

GOLD_COLUMNS = """processed_flag, count(*) AS total_records_processed,
       max(processed_time) AS latest_data_freshness, sum(amount)::DOUBLE AS total_transaction_value,
       avg(amount) AS avg_transaction_value,
       count(*) FILTER (amount > 19) AS anomalous_high_value_count"""


def is_number(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is a number in plain decimal notation."""
    return rf"regexp_full_match({expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"


def is_bigint(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is an integer string that fits in a BIGINT."""
    return f"(regexp_full_match({expr}, ' *[+-]?[0-9]+ *') AND TRY_CAST({expr} AS BIGINT) NOTNULL)"


def try_cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that casts ``expr`` to an integer type, or null if invalid."""
    return rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS {sql_type})"


def money(expr: str) -> str:
    """Return SQL that casts ``expr`` to a decimal amount, or null if invalid."""
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST({expr} AS DECIMAL(18,4)) END"


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,4)"


def try_cast_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a UTC timestamp, or null if invalid."""
    return rf"""timezone('UTC', CASE
      WHEN regexp_full_match({expr}, ' *\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):[0-5]\d *')
        THEN try_strptime(trim({expr}), '%m/%d/%Y %H:%M')
      WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
        THEN try_strptime(trim({expr}), '%Y-%m-%d %H:%M:%S') END)"""


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of ``timestamp``."""
    return f"timezone('UTC', {timestamp})::DATE"


def as_silver(relation: str) -> str:
    """Return a query that maps the Bronze rows in ``relation`` to the Silver schema."""
    return f"""SELECT transaction_id, customer_id AS user_id, price AS amount,
      {try_cast_timestamp("transactional_date")} AS transaction_time, ingestion_time, file_name,
      file_arrival_time, {REPLAY_TIME} AS processed_time, 1 AS processed_flag, product_id, payment,
      credit_card, loyalty_card, cost, quantity FROM {relation}"""


def build_merge_ctes(batch_filter: str = "true", suffix: str = "") -> str:
    """Build the ``valid``, ``winners`` and ``merged`` CTEs to upsert selected Bronze batches."""
    return f"""
valid{suffix} AS (
  SELECT * FROM bronze_transactions WHERE transaction_id NOTNULL AND price NOTNULL AND {batch_filter}),
winners{suffix} AS (
  SELECT * FROM valid{suffix}
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1),
merged{suffix} AS (
  SELECT * FROM silver_transactions ANTI JOIN winners{suffix} USING (transaction_id)
  UNION ALL {as_silver(f"winners{suffix}")})"""


MERGE_CTES = build_merge_ctes()

CHANGE_FEED_CTES = f"""{MERGE_CTES},
batch_winners AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id, batch_no ORDER BY {ARRIVAL_ORDER_DESC}) = 1),
feed AS (
  SELECT transaction_id, batch_no, coalesce(lag(price) OVER history, s.amount) AS old_amount,
         price AS new_amount, b.file_name, lead(batch_no) OVER history AS replaced_in_batch,
         customer_id
  FROM batch_winners b LEFT JOIN silver_transactions s USING (transaction_id)
  WINDOW history AS (PARTITION BY transaction_id ORDER BY batch_no))"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(folded_names, '{name}')], '')"


# Parse the archived files into ``headers``, ``records`` (split into fields) and ``loaded`` (typed).
LOAD_CTES = rf"""
candidates AS (
  SELECT *, octet_length(content) AS size_bytes, try(decode(content)) AS text
  FROM landing_files WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/')),
line_lists AS (
  SELECT file_name, batch_no, file_arrival_time,
         list_filter(regexp_split_to_array(regexp_replace(text, '^\x{{FEFF}}', ''), '\r?\n|\r$'),
                     lambda line: line <> '') AS lines
  FROM candidates WHERE text NOTNULL),
split_lines AS (
  SELECT *, list_transform(
           regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1),
           lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
  FROM (SELECT file_name, batch_no, file_arrival_time, unnest(lines) AS line,
               generate_subscripts(lines, 1) - 1 AS line_no FROM line_lists)),
headers AS (
  SELECT file_name, batch_no, file_arrival_time, line AS header, fields AS names,
         list_transform(fields, lambda f: lower(f)) AS folded_names
  FROM split_lines WHERE line_no = 0),
records AS (
  SELECT l.*, names, folded_names FROM split_lines l JOIN headers USING (file_name)
  WHERE line_no > 0),
loaded AS (
  SELECT {try_cast_integer(_field("transaction_id"))} AS transaction_id,
         {_field("transactional_date")} AS transactional_date, {_field("product_id")} AS product_id,
         {try_cast_integer(_field("customer_id"))} AS customer_id, {_field("payment")} AS payment,
         {_field("credit_card")} AS credit_card, {_field("loyalty_card")} AS loyalty_card,
         {money(_field("cost"))} AS cost, {try_cast_integer(_field("quantity"), "INT")} AS quantity,
         {money(_field("price"))} AS price, file_name, file_arrival_time, batch_no, line_no
  FROM records)"""
