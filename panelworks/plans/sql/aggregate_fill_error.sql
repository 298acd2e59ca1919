-- uses: reported_changes
WITH cells AS (SELECT geo, time_period, avg(obs_value) AS cell FROM reported_changes GROUP BY ALL)
SELECT agg_code, count(DISTINCT member_geo) AS n_members, count(*) AS n_cells,
       avg(whole.cell - part.cell) AS mean_error,
       avg(abs(whole.cell - part.cell)) AS mae,
       sqrt(avg((whole.cell - part.cell) ** 2)) AS rmse
FROM (SELECT DISTINCT agg_code, member_geo FROM memberships)
JOIN cells whole ON whole.geo = agg_code
JOIN cells part ON part.geo = member_geo AND part.time_period = whole.time_period
GROUP BY agg_code
