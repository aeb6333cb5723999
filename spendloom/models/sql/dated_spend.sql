-- The spend rows of the reporting calendar, with null measures as 0.
-- uses: spend_rows
SELECT * REPLACE (coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
                  coalesce(spend_usd, 0) AS spend_usd)
FROM spend_rows
WHERE spend_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-30'
