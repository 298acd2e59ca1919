WITH cells AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (CASE WHEN isfinite(obs_value) THEN obs_value + 0.0 END AS obs_value) FROM observations)
),
counts AS (
    SELECT column_name, count(cell) AS filled, count(DISTINCT cell) AS different
    FROM cells UNPIVOT (cell FOR column_name IN (COLUMNS(*))) GROUP BY column_name
)
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM observations) AS n_rows,
       coalesce(filled, 0) AS n_filled,
       coalesce(different, 0) AS n_distinct,
       n_distinct <= 1 OR 2 * n_filled < (SELECT count(*) FROM observations) AS uninformative
FROM (DESCRIBE observations) LEFT JOIN counts USING (column_name)
