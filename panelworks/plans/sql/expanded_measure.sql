-- The rows of `measure`, with each aggregate's rows copied to the members that lack the year.
WITH placed AS (
    SELECT row_id, geo, time_period, cpa2_1, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value
    FROM measure
    WHERE geo IS NOT NULL AND time_period IS NOT NULL
),
own AS (
    SELECT *, geo AS source_geo, 0 AS src_order, false AS is_copy
    FROM placed
    WHERE geo NOT IN (SELECT agg_code FROM memberships)
),
copies AS (
    SELECT p.row_id, m.member_geo AS geo, p.time_period, p.cpa2_1, p.obs_value,
           p.geo AS source_geo, m.src_order, true AS is_copy
    FROM placed p
    JOIN (SELECT DISTINCT * FROM memberships) m ON p.geo = m.agg_code
    WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.geo = m.member_geo AND own.time_period = p.time_period)
)
SELECT * FROM (SELECT * FROM own UNION ALL SELECT * FROM copies)
WHERE geo NOT IN ('UA', 'TR', 'ME', 'RS', 'RO')
