-- All the costs per click whose quantiles are estimated.
-- uses: spend_rows
SELECT platform, date_trunc('month', spend_date)::DATE AS month_start,
       list(spend_usd::DOUBLE / clicks) AS prices
FROM spend_rows
WHERE clicks > 0 AND spend_usd >= 0 AND spend_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-30'
GROUP BY ALL
