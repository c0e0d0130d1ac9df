"""DuckDB SQL equivalents of the ``ingestion`` plans."""

from tillhouse.plans.shared_sql import (
    LOAD_CTES,
    REPLAY_TIME,
    SOURCE_COLUMNS,
    SOURCE_NAMES,
    is_bigint,
    is_number,
    total,
    try_cast_integer,
)

# All columns of ``bronze_ingest`` except ``rescued_data``.
BRONZE_RECORDS = f"""
WITH {LOAD_CTES}
SELECT {SOURCE_COLUMNS}, file_name, file_arrival_time, {REPLAY_TIME} AS ingestion_time FROM loaded
"""

SCHEMA_DRIFT_INGEST = f"""
WITH {LOAD_CTES},
added AS (
  SELECT name AS column_name, batch_no AS first_batch_no
  FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers)
  WHERE name <> '' AND name NOT LIKE 'Unnamed%' AND NOT list_contains({SOURCE_NAMES}, lower(name))
  QUALIFY row_number() OVER (
    PARTITION BY lower(name) ORDER BY batch_no, file_arrival_time, file_name, place) = 1),
cells AS (
  SELECT column_name, first_batch_no, batch_no = first_batch_no AS is_first,
         nullif(fields[list_position(folded_names, lower(column_name))], '') AS text
  FROM added LEFT JOIN records ON list_contains(folded_names, lower(column_name))),
types AS (
  SELECT column_name,
         CASE count(text) FILTER (is_first) WHEN 0 THEN 'string'
           WHEN count(*) FILTER (is_first AND {is_bigint("text")}) THEN 'bigint'
           WHEN count(*) FILTER (is_first AND {is_number("text")}) THEN 'double'
           ELSE 'string' END AS data_type
  FROM cells GROUP BY column_name),
judged AS (
  SELECT *, CASE data_type WHEN 'bigint' THEN {try_cast_integer("text")} NOTNULL
              WHEN 'double' THEN {is_number("text")} ELSE true END AS fits
  FROM cells JOIN types USING (column_name))
SELECT column_name, first_batch_no, data_type, count(text) FILTER (fits) AS stored_values,
       count(text) FILTER (NOT fits) AS rescued_values
FROM judged GROUP BY ALL
"""

QUARANTINE_POISON_FILES = f"""
WITH {LOAD_CTES}
SELECT file_name, batch_no, size_bytes, if(text ISNULL, 'invalid_utf8', 'no_header') AS reason
FROM candidates ANTI JOIN headers USING (file_name)
"""

FILE_MANIFEST = f"""
WITH {LOAD_CTES}
SELECT file_name, processed_at, NULL::BIGINT AS row_count FROM processed_files
UNION ALL
SELECT file_name, {REPLAY_TIME}, count(*) - 1
FROM split_lines ANTI JOIN processed_files USING (file_name) GROUP BY file_name
"""

REPAIR_QUARANTINED_FILES = f"""
WITH {LOAD_CTES},
undecodable AS (
  SELECT file_name, regexp_replace(hex(content), '(..)', ' \\1', 'g') AS bytes
  FROM candidates ANTI JOIN processed_files USING (file_name) WHERE text ISNULL)
SELECT file_name AS quarantined_as, file_name || '.utf8.csv' AS file_name,
       len(list_filter(split(bytes, ' 0A'), lambda line: line NOT IN ('', ' 0D'))) - 1 AS row_count
FROM undecodable
WHERE NOT regexp_matches(bytes, ' (0[0-8BCEF]|[189].|7F|(C[2-9A-F]|[DE].|F[0-4]) [AB].)')
"""

# All columns of ``landing_dry_run`` except ``rescued_rows``.
DRY_RUN_COUNTS = f"""
WITH {LOAD_CTES},
judged AS (SELECT *, transaction_id NOTNULL AND price NOTNULL AS is_valid FROM loaded)
SELECT file_name,
       CASE WHEN text ISNULL THEN 'invalid_utf8' WHEN header ISNULL THEN 'no_header' END AS reason,
       count(line_no) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
       {total("price", "is_valid")} AS valid_amount
FROM candidates ANTI JOIN processed_files USING (file_name)
LEFT JOIN headers USING (file_name) LEFT JOIN judged USING (file_name)
GROUP BY file_name, reason
"""

DISCOVER_NEW_FILES = f"""
WITH {LOAD_CTES}
SELECT file_name, batch_no, file_arrival_time, size_bytes
FROM candidates ANTI JOIN processed_files USING (file_name)
"""

HEADER_DRIFT_REPORT = f"""
WITH {LOAD_CTES},
distinct_headers AS (
  SELECT header, names, count(*) AS file_count, min(batch_no) AS first_batch_no
  FROM headers GROUP BY ALL),
header_fields AS (
  SELECT *, name = '' OR name LIKE 'Unnamed%' AS is_nameless,
         list_position({SOURCE_NAMES}, lower(name)) AS source_place,
         NOT is_nameless
           AND place = min(place) OVER (PARTITION BY header, is_nameless, lower(name)) AS counts
  FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM distinct_headers)),
summaries AS (
  SELECT header, file_count, first_batch_no, (count(*) FILTER (is_nameless))::INT AS nameless_count,
         string_agg(name, ',' ORDER BY place) FILTER (counts AND source_place ISNULL) AS added,
         string_agg(name, ',' ORDER BY place)
           FILTER (counts AND source_place NOTNULL AND name <> lower(name)) AS recased,
         coalesce(list(source_place ORDER BY place) FILTER (counts AND source_place NOTNULL), [])
           AS places
  FROM header_fields GROUP BY header, file_count, first_batch_no)
SELECT header, file_count, first_batch_no, nameless_count, coalesce(added, '') AS new_columns,
       coalesce(recased, '') AS recased_columns,
       coalesce(array_to_string(
         list_filter({SOURCE_NAMES}, lambda name, i: NOT list_contains(places, i)), ','), '')
         AS missing_columns,
       places <> list_sort(places) AS reordered
FROM summaries
"""

RESCUE_RAGGED_LINES = f"""
WITH {LOAD_CTES},
measured AS (
  SELECT file_name, line, len(fields)::INT AS found_fields, len(names) AS header_fields,
         list_max(list_transform(names, lambda name, i: if(name = '', 0, i)))::INT
           AS expected_fields
  FROM records)
SELECT file_name, if(found_fields < expected_fields, 'short', 'long') AS problem, expected_fields,
       found_fields, line AS raw_line
FROM measured WHERE found_fields NOT BETWEEN expected_fields AND header_fields
"""

REDELIVERED_FILES = f"""
WITH {LOAD_CTES}
SELECT file_name, batch_no,
       first(file_name) OVER (PARTITION BY content ORDER BY batch_no, file_arrival_time, file_name)
         AS original_file_name,
       size_bytes
FROM candidates WHERE size_bytes > 0 QUALIFY file_name <> original_file_name
"""
