SELECT CAST(published_at AS DATE) AS release_day,
       count(*) AS n_revisions,
       count(*) FILTER (change_kind = 'withdraw') AS n_withdrawn,
       count(*) FILTER (change_kind = 'set' AND NOT coalesce(isfinite(obs_value), false)) AS n_missing,
       count(*) FILTER (received_at > published_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT ON (revision_id) * FROM revisions)
WHERE published_at IS NOT NULL
GROUP BY ALL
