-- The age of each tenant's last delivery with data at noon on 2 April 2025.
WITH feeds AS (
    SELECT DISTINCT tenant, unnest(['meta', 'google', 'customers']) AS feed,
           unnest([25, 25, 49]) AS warn_hours, unnest([49, 49, 73]) AS error_hours
    FROM landing_lines
),
newest AS (
    SELECT tenant, feed, max(delivered_at) AS last_delivery
    FROM landing_lines
    WHERE line_no > 1 AND line_text <> '' AND delivered_at <= TIMESTAMP '2025-04-02 12:00:00'
    GROUP BY ALL
)
SELECT tenant, feed, last_delivery,
       epoch(TIMESTAMP '2025-04-02 12:00:00' - last_delivery) / 3600 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > error_hours THEN 'error'
            WHEN age_hours > warn_hours THEN 'warn' ELSE 'pass' END AS status
FROM feeds LEFT JOIN newest USING (tenant, feed)
