-- Changes of tier between consecutive versions.
-- uses: customer_versions
SELECT later.valid_from AS changed_at, earlier.plan_tier AS from_tier, later.plan_tier AS to_tier,
       CASE WHEN later.tier_rank > earlier.tier_rank THEN 'upgrade'
            WHEN later.tier_rank < earlier.tier_rank THEN 'downgrade' ELSE 'other' END AS direction,
       count(*) AS customer_count
FROM customer_versions AS earlier
JOIN customer_versions AS later
    ON later.customer_id = earlier.customer_id AND later.valid_from = earlier.valid_to
WHERE later.plan_tier IS DISTINCT FROM earlier.plan_tier
GROUP BY ALL
