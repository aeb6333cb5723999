-- The delivery of each tenant and feed that each day's run reads.
SELECT run_day + INTERVAL 6 HOUR AS run_ts, tenant, feed, max(delivered_at) AS delivered_at
FROM (SELECT DISTINCT delivered_at::DATE AS run_day FROM landing_lines)
JOIN (SELECT DISTINCT tenant, feed, delivered_at FROM landing_lines)
    ON delivered_at::DATE <= run_day
WHERE feed IN ('meta', 'google', 'customers')
GROUP BY ALL
