-- Both ad feeds, conformed and stacked.
-- uses: spend_rows
SELECT * EXCLUDE (_loaded_at, raw_amount) FROM spend_rows
