-- Expected deliveries that are absent or empty.
WITH deliveries AS (
    SELECT tenant, feed, delivered_at, bool_or(line_no > 1 AND line_text <> '') AS has_data
    FROM landing_lines
    GROUP BY ALL
),
expected AS (
    SELECT tenant, unnest(['meta', 'google', 'customers']) AS feed, delivery_day
    FROM (SELECT DISTINCT tenant, unnest((SELECT list(DISTINCT delivered_at::DATE) FROM deliveries))
          FROM deliveries) AS tenant_days(tenant, delivery_day)
),
found AS (
    SELECT e.*,
           arg_max(has_data, delivered_at) FILTER (delivered_at::DATE = delivery_day) AS has_data,
           max(delivered_at) FILTER (delivered_at::DATE < delivery_day) AS previous_delivery
    FROM expected AS e LEFT JOIN deliveries USING (tenant, feed)
    GROUP BY ALL
)
SELECT tenant, feed, delivery_day, if(has_data IS NULL, 'absent', 'empty') AS problem,
       previous_delivery
FROM found
WHERE has_data IS NOT TRUE
