-- The customers below the top tier at the cut, and whether they ended on a higher one.
-- uses: customer_versions
SELECT customer_id, at_cut.plan_tier,
       coalesce(final.tier_rank > at_cut.tier_rank, false) AS upgraded
FROM customer_versions AS at_cut JOIN customer_versions AS final USING (customer_id)
WHERE at_cut.valid_from <= TIMESTAMP '2025-03-23 06:00:00'
  AND coalesce(at_cut.valid_to > TIMESTAMP '2025-03-23 06:00:00', true)
  AND at_cut.tier_rank < 4 AND final.valid_to IS NULL
