"""SQL fragments shared by the SQL restatements of the jobs.

The statements restate, in plain SQL over the base tables, what each job
returns; the tests run them on DuckDB and compare with the Spark result.
"""

# A text date parsed by the accepted forms (DATE or NULL), for a column name.
PARSED_DATE_SQL = """coalesce(
  CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
       THEN CAST(try_strptime(trim({c}), '%Y/%m/%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN CAST(try_strptime(trim({c}), '%Y-%m-%dT%H:%M:%S') AS DATE) END,
  CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}')
       THEN CAST(try_strptime(trim({c}) || '-01', '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}')
       THEN CAST(try_strptime(trim({c}) || '-01-01', '%Y-%m-%d') AS DATE) END)"""

# Clean positions: universe firms, latest version per position, with the parsed
# start date, start_year and start_month.
CLEAN_POSITIONS_CTE = """clean AS (
  SELECT * EXCLUDE (rn_),
         CAST(year(start_date) AS INTEGER) AS start_year,
         strftime(start_date, '%Y-%m') AS start_month
  FROM (
    SELECT p.*, """ + PARSED_DATE_SQL.format(c="p.startdate") + """ AS start_date,
           row_number() OVER (PARTITION BY p.position_id ORDER BY p.loaded_at DESC) AS rn_
    FROM job_positions p
    WHERE p.rcid IN (SELECT rcid FROM firm_links WHERE rcid IS NOT NULL)
  ) WHERE rn_ = 1
)"""

POSITION_COLUMNS_SQL = ("position_id, user_id, weight, salary, startdate, enddate, rcid, "
                        "title_raw, role_k50, role_k150, role_k500, role_k1000, role_k1500, "
                        "role_k5000, role_k10000, role_k15000, onet_title, description, loaded_at")
