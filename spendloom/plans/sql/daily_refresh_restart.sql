-- Per tenant, the daily runs that published and the mart that the last of them left.
-- uses: csv_rejects, delivered_spend
WITH runs AS (
    SELECT tenant, unnest((SELECT list(DISTINCT delivered_at::DATE) FROM landing_lines)) AS run_day
    FROM (SELECT DISTINCT tenant FROM landing_lines)
),
seen AS (
    SELECT tenant, run_day, feed, max(delivered_at) AS delivered_at
    FROM runs JOIN (SELECT DISTINCT tenant, feed, delivered_at FROM landing_lines) USING (tenant)
    WHERE feed IN ('meta', 'google') AND delivered_at::DATE <= run_day
    GROUP BY ALL
),
loadable AS (
    SELECT tenant, run_day
    FROM seen ANTI JOIN csv_rejects USING (tenant, feed, delivered_at)
    GROUP BY ALL
    HAVING count(*) = 2
),
content AS (
    SELECT tenant, run_day, count(DISTINCT (platform, spend_date)) AS mart_rows,
           sum(spend_usd) AS spent,
           bool_and(coalesce(
               convertible AND campaign_id IS NOT NULL AND impressions IS NOT NULL
               AND clicks IS NOT NULL AND spend_usd >= 0 AND day_usd < 1000000000000
               AND spend_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-30', false))
           AND count(*) = count(DISTINCT (platform, campaign_id, spend_date))
           AND count(DISTINCT (platform, campaign_id))
               = count(DISTINCT (platform, campaign_id, campaign_name)) AS sound
    FROM seen JOIN (
        SELECT *, platform AS feed,
               sum(spend_usd) OVER (PARTITION BY tenant, platform, delivered_at, spend_date)
                   AS day_usd
        FROM delivered_spend
    ) USING (tenant, feed, delivered_at)
    GROUP BY tenant, run_day
),
published AS (
    SELECT tenant, run_day, run_day AS day, coalesce(mart_rows, 0) AS size,
           coalesce(spent, 0) AS amount
    FROM loadable LEFT JOIN content USING (tenant, run_day)
    WHERE sound IS NOT FALSE
)
SELECT tenant, count(day) AS published_runs, count(*) - count(day) AS blocked_runs,
       max(day) AS published_day, arg_max(size, day) AS mart_rows,
       arg_max(amount, day)::DECIMAL(18, 2) AS total_spend_usd
FROM runs LEFT JOIN published USING (tenant, run_day)
GROUP BY tenant
