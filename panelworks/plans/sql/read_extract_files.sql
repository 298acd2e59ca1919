WITH records AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS record FROM extract_lines
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM records
),
headers AS (
    SELECT file_id, record AS header_record, [replace(lower(field), ' ', '_') FOR field IN fields] AS names
    FROM split WHERE line_no = 1
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_id)
),
judged AS (
    SELECT *,
           fields[list_position(names, 'time_period')] AS period_text,
           fields[list_position(names, 'obs_value')] AS value_text,
           CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(value_text AS DOUBLE) END AS number,
           CASE WHEN fields IS NULL OR names IS NULL OR len(fields) <> len(names) THEN 'bad_fields'
                WHEN NOT regexp_full_match(period_text, '[0-9]{4}') THEN 'bad_period'
                WHEN value_text NOT IN (':', 'NaN') AND NOT coalesce(isfinite(number), false) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM split LEFT JOIN headers USING (file_id)
    WHERE line_no <> 1 AND record <> '' AND record IS DISTINCT FROM header_record
)
SELECT line_id, file_id, status,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'dataflow')] END AS dataflow,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'last_update')] END AS last_update,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'freq')] END AS freq,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'indic_bt')] END AS indic_bt,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'cpa2_1')] END AS cpa2_1,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 's_adj')] END AS s_adj,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'unit')] END AS unit,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'geo')] END AS geo,
       CASE WHEN status = 'ok' THEN TRY_CAST(period_text AS INT) END AS time_period,
       CASE WHEN status = 'ok' THEN number END AS obs_value,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'obs_flag')] END AS obs_flag,
       CASE WHEN status = 'ok' THEN fields[list_position(names, 'conf_status')] END AS conf_status
FROM judged
