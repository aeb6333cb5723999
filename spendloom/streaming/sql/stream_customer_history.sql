-- The live history ends up as the history of all runs.
-- uses: snap_customers
SELECT * EXCLUDE (version_id) FROM snap_customers
