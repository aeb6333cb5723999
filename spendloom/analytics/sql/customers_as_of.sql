-- The versions that were valid at three moments.
-- uses: customer_versions
SELECT as_of, customer_id, email, plan_tier, valid_from
FROM (VALUES (TIMESTAMP '2025-03-20 06:00:00'), (TIMESTAMP '2025-03-25 12:00:00'),
             (TIMESTAMP '2025-03-28 12:00:00')) AS moments(as_of)
JOIN customer_versions ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
