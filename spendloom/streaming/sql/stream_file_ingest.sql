-- The convertible lines of all ad deliveries.
-- uses: delivered_spend
SELECT * EXCLUDE (is_latest, convertible) FROM delivered_spend WHERE convertible
