-- Fact rows that are credits.
-- uses: fact_rows
SELECT spend_key, spend_usd FROM fact_rows WHERE spend_usd < 0
