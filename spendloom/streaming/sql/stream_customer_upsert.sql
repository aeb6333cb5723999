-- Each customer's newest row and the number of their rows.
-- uses: customer_upsert_latest, customer_rows
SELECT * EXCLUDE (run_ts)
FROM customer_upsert_latest
JOIN (SELECT customer_id, count(*) AS rows_seen FROM customer_rows WHERE convertible GROUP BY ALL)
    USING (customer_id)
