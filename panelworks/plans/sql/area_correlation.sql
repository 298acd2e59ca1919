-- uses: panel_cells
WITH members AS (SELECT * FROM memberships WHERE member_geo IN (SELECT geo FROM panel_cells)),
fellows AS (
    SELECT DISTINCT a.member_geo AS geo_a, b.member_geo AS geo_b
    FROM members a JOIN members b ON a.agg_code = b.agg_code AND a.member_geo < b.member_geo
),
shared_years AS (
    SELECT geo_a, geo_b, a.tenths AS x, b.tenths AS y
    FROM fellows
    JOIN panel_cells a ON a.geo = geo_a
    JOIN panel_cells b ON b.geo = geo_b AND b.time_period = a.time_period
)
SELECT geo_a, geo_b, count(x) AS n_years,
       CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS correlation
FROM fellows LEFT JOIN shared_years USING (geo_a, geo_b)
GROUP BY ALL
