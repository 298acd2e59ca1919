-- uses: read_extract_files
SELECT file_id,
       count(*) AS n_lines,
       count(*) FILTER (status IS NULL) AS n_skipped,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status <> 'ok') AS n_bad,
       count(*) FILTER (status = 'ok' AND obs_value IS NULL) AS n_missing,
       min(time_period) AS first_year,
       max(time_period) AS last_year
FROM extract_lines LEFT JOIN read_extract_files USING (line_id, file_id)
GROUP BY file_id
