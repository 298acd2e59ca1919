-- The good lines of the deliveries, as observations.
-- uses: read_extract_files
SELECT line_id AS row_id, * EXCLUDE (line_id, file_id, status) FROM read_extract_files WHERE status = 'ok'
