-- uses: reported_changes
WITH scoped AS (SELECT unnest(['geo', 'all']) AS scope, unnest([geo, '*']) AS geo, obs_value FROM reported_changes),
fences AS (
    SELECT scope, geo, count(*) AS n_rows,
           quantile_cont(obs_value, 0.25) AS q1, quantile_cont(obs_value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM scoped GROUP BY scope, geo
)
SELECT scope, geo, n_rows, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (obs_value NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9) AS n_outliers,
       n_outliers / n_rows AS outlier_share
FROM scoped JOIN fences USING (scope, geo)
GROUP BY scope, geo, n_rows, q1, q3, lower_fence, upper_fence
