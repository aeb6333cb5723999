-- Campaigns ranked by lifetime spend.
-- uses: campaign_days
WITH lifetime AS (
    SELECT platform, campaign_id, sum(spend_usd) AS spent
    FROM campaign_days
    GROUP BY ALL
    HAVING spent > 0
)
SELECT platform, campaign_id, spent::DECIMAL(18, 2) AS spend_usd,
       row_number() OVER ranked AS spend_rank,
       (sum(spent) OVER ranked)::DOUBLE / (sum(spent) OVER budget)::DOUBLE AS cumulative_share,
       (sum(spent) OVER ranked - spent) * 5 < sum(spent) OVER budget * 4 AS is_core
FROM lifetime
WINDOW budget AS (PARTITION BY platform),
       ranked AS (PARTITION BY platform ORDER BY spent DESC, campaign_id)
