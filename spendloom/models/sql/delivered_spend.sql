-- The accepted lines of all ad deliveries under the common names, and whether they convert.
-- uses: csv_records
SELECT tenant, delivered_at, file_name, line_no, cells[2] AS campaign_id, cells[3] AS campaign_name,
       CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND cells[1] >= '0001'
            THEN TRY_CAST(cells[1] AS DATE) END AS spend_date,
       TRY_CAST(cells[4] AS INTEGER) AS impressions, TRY_CAST(cells[5] AS INTEGER) AS clicks,
       CASE WHEN feed = 'meta'
            THEN TRY_CAST(TRY_CAST(cells[6] AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(12, 2))
            WHEN abs(TRY_CAST(cells[6] AS DOUBLE)) < 0.001 THEN 0
            ELSE TRY_CAST(TRY_CAST(cells[6] AS DOUBLE)::VARCHAR AS DECIMAL(12, 2))
       END::DECIMAL(12, 2) AS spend_usd,
       feed AS platform, is_latest,
       (cells[1] IS NULL) = (spend_date IS NULL) AND (cells[4] IS NULL) = (impressions IS NULL)
           AND (cells[5] IS NULL) = (clicks IS NULL) AND (cells[6] IS NULL) = (spend_usd IS NULL)
           AS convertible
FROM csv_records
WHERE feed <> 'customers' AND reason IS NULL
