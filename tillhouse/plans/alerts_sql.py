"""DuckDB reference queries for ``alerts``."""

from tillhouse.plans.shared_sql import CHANGE_FEED_CTES, MERGE_CTES, total, utc_day

HIGH_VALUE_TRANSACTIONS = """
SELECT transaction_id, user_id, amount, payment FROM silver_transactions WHERE amount > 19
"""

ANOMALY_ALERT = """
SELECT 'WARNING' AS level, 'SECURITY_ALERT' AS event_type, 19::DECIMAL(18,4) AS threshold,
       count(*) AS anomaly_count,
       array_to_string(list(transaction_id ORDER BY amount DESC, transaction_id)[:100], ',')
         AS top_ids
FROM silver_transactions WHERE amount > 19 HAVING count(*) > 0
"""

ALERT_CHANGES = f"""
WITH {CHANGE_FEED_CTES}
SELECT transaction_id, batch_no, if(new_amount > 19, 'raised', 'cleared') AS alert_state,
       customer_id AS user_id, old_amount, new_amount
FROM feed WHERE (new_amount > 19) <> coalesce(old_amount > 19, false)
"""

ALERT_CUSTOMER_CONTEXT = f"""
SELECT a.transaction_id, a.user_id, a.amount, count(p.amount) AS prior_count,
       {total("p.amount")} AS prior_amount, count(*) FILTER (p.amount > 19)
         AS prior_high_value_count
FROM silver_transactions a LEFT JOIN silver_transactions p
  ON p.user_id = a.user_id AND p.transaction_time < a.transaction_time
 AND p.transaction_time >= a.transaction_time - INTERVAL 24 HOURS
WHERE a.amount > 19 GROUP BY ALL
"""

TOP_ALERT_PRODUCTS = f"""
WITH products AS (
  SELECT {utc_day("transaction_time")} AS event_day, product_id, count(*) AS transaction_count,
         count(*) FILTER (amount > 19) AS high_value_count,
         {total("amount", "amount > 19")} AS high_value_amount
  FROM silver_transactions WHERE transaction_time NOTNULL AND product_id NOTNULL GROUP BY ALL)
SELECT event_day,
       (row_number() OVER (PARTITION BY event_day
          ORDER BY high_value_count DESC, high_value_amount DESC, product_id))::INT AS place,
       product_id, transaction_count, high_value_count, high_value_amount
FROM products WHERE high_value_count > 0 QUALIFY place <= 10
"""

THRESHOLD_SWEEP = f"""
SELECT threshold::INT AS threshold, count(amount) AS alert_count,
       count(DISTINCT user_id) AS alert_users, {total("amount")} AS alert_amount,
       count(amount) / (SELECT nullif(count(*), 0) FROM silver_transactions) AS alert_share
FROM range(1, 51) AS thresholds(threshold) LEFT JOIN silver_transactions ON amount > threshold
GROUP BY threshold
"""

PRODUCT_AMOUNT_LIMITS = """
WITH RECURSIVE clipping AS (
  SELECT product_id, 'infinity'::DOUBLE AS amount_limit, 0::DOUBLE AS mean_amount,
         count(*) AS kept_rows, count(*) AS all_rows, -1 AS rounds, true AS goes_on
  FROM silver_transactions WHERE product_id NOTNULL GROUP BY product_id
  UNION ALL
  SELECT product_id, avg(amount) + 3 * coalesce(stddev_samp(amount), 0) AS next_limit, avg(amount),
         count(*), all_rows, rounds + 1, max(amount) > next_limit AND min(amount) < max(amount)
  FROM clipping JOIN silver_transactions USING (product_id)
  WHERE goes_on AND amount <= amount_limit GROUP BY product_id, all_rows, rounds)
SELECT product_id, amount_limit, mean_amount, kept_rows, all_rows - kept_rows
  AS outlier_rows, rounds
FROM clipping WHERE NOT goes_on
"""

SHARED_CARD_ALERT_GROUPS = """
WITH RECURSIVE holders AS (
  SELECT DISTINCT user_id, credit_card FROM silver_transactions
  WHERE user_id NOTNULL AND credit_card <> ''),
links AS (
  SELECT DISTINCT a.user_id, b.user_id AS other FROM holders a JOIN holders b USING (credit_card)),
users AS (
  SELECT user_id, count(*) FILTER (amount > 19) AS high FROM silver_transactions
  WHERE user_id NOTNULL GROUP BY user_id),
reach AS (
  SELECT user_id, user_id AS origin FROM users
  UNION SELECT other, origin FROM reach JOIN links USING (user_id) WHERE origin < other)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(high) OVER (PARTITION BY group_id))::BIGINT AS group_high_value_count
FROM users JOIN (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY user_id)
  USING (user_id)
"""

EXPECTED_AMOUNT_MODEL = f"""
WITH {MERGE_CTES},
line AS (
  SELECT regr_slope(amount, cost) AS slope, regr_intercept(amount, cost) AS intercept
  FROM silver_transactions HAVING count(DISTINCT cost) > 1),
model AS (
  SELECT slope, intercept, sqrt(avg(pow(amount - (intercept + slope * cost), 2))) AS error
  FROM line, silver_transactions GROUP BY ALL)
SELECT transaction_id, price AS amount, intercept + slope * cost AS expected_amount,
       abs(price - expected_amount) > 3 * error AS suspicious
FROM winners, model WHERE cost NOTNULL
"""
