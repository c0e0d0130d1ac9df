"""DuckDB SQL equivalents of the ``recovery`` plans."""

from tillhouse.plans.shared_sql import (
    GOLD_COLUMNS,
    KPI_COLUMNS,
    LOAD_CTES,
    MERGE_CTES,
    as_silver,
    build_merge_ctes,
)

BRONZE_RESTART = f"""
WITH {LOAD_CTES} SELECT file_name, file_arrival_time, count(*) AS row_count FROM records
GROUP BY ALL
"""

INGEST_AFTER_LOST_CHECKPOINT = f"""
WITH {LOAD_CTES},
runs AS (
  SELECT DISTINCT batch_no, (dense_rank() OVER (ORDER BY batch_no))::INT AS run_no
  FROM landing_files)
SELECT file_name, run_no, count(*) - 1 AS row_count
FROM split_lines JOIN runs USING (batch_no) ANTI JOIN processed_files USING (file_name) GROUP BY ALL
"""

SILVER_RESTART = f"""
WITH {MERGE_CTES} SELECT transaction_id, user_id, amount, payment, file_name FROM merged
"""

GOLD_RESTART = f"""
SELECT 1 AS run_no, {GOLD_COLUMNS} FROM silver_transactions
WHERE processed_time < TIMESTAMPTZ '2024-02-28 00:00:00+00' GROUP BY processed_flag
UNION ALL SELECT 2, {GOLD_COLUMNS} FROM silver_transactions GROUP BY processed_flag
"""

SILVER_RESTORE = f"""
WITH {build_merge_ctes("batch_no <= 6")}
SELECT transaction_id, user_id, amount, payment, file_name, ingestion_time FROM merged
"""

UNDO_BAD_BATCH = f"""
WITH {MERGE_CTES}, {build_merge_ctes("batch_no <> 7", "_without")}
SELECT transaction_id, if(r.amount ISNULL, 'delete', 'revert') AS action, price AS bad_amount,
       r.amount AS restored_amount, r.file_name AS restored_file_name
FROM winners LEFT JOIN merged_without r USING (transaction_id) WHERE batch_no = 7
"""

UNDO_TWO_BATCHES = f"""
WITH {MERGE_CTES}, {build_merge_ctes("batch_no <> 7", "_once")},
{build_merge_ctes("batch_no NOT IN (7, 8)", "_twice")}
SELECT transaction_id, m.amount AS merged_amount, o.amount AS first_undo_amount,
       t.amount AS second_undo_amount, t.user_id, t.file_name
FROM merged m LEFT JOIN merged_once o USING (transaction_id)
LEFT JOIN merged_twice t USING (transaction_id)
"""

RECOVER_AND_RESUME = " UNION ALL ".join(
    f"""(WITH {build_merge_ctes(f"batch_no {batch_condition}")}
         SELECT {stage_no} AS stage_no, processed_flag, {KPI_COLUMNS} FROM merged GROUP BY processed_flag)"""
    for stage_no, batch_condition in enumerate(
        ("<= 7", "<= 3", "<= 6", "<> 7"), start=1
    )
)

REBUILD_SILVER_AS_OF = (
    f"WITH {build_merge_ctes('batch_no <= 6')} {as_silver('winners')}"
)
