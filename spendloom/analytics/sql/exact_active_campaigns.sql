-- The exact counts that the campaign sketches estimate.
-- uses: dated_spend
WITH periods AS (
    SELECT *, unnest([strftime(spend_date, '%Y-%m'),
                      year(spend_date) || '-Q' || quarter(spend_date), 'all']) AS period_label
    FROM dated_spend
    WHERE campaign_id IS NOT NULL
)
SELECT period_label, coalesce(p.platform, 'all') AS platform, count(*) AS row_count,
       count(DISTINCT (p.platform, campaign_id)) AS campaigns
FROM periods AS p
GROUP BY period_label, ROLLUP (p.platform)
