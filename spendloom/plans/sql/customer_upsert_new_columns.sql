-- Each tenant's customer deliveries, upserted behind the tenant's own watermark.
-- uses: delivered_customers
WITH typed AS (SELECT * FROM delivered_customers WHERE convertible),
deliveries AS (
    SELECT tenant, delivered_at, max(_loaded_at) AS newest
    FROM (SELECT DISTINCT tenant, delivered_at FROM landing_lines WHERE feed = 'customers')
    LEFT JOIN typed USING (tenant, delivered_at)
    GROUP BY ALL
),
marks AS (
    SELECT this.tenant, this.delivered_at, count(earlier.tenant) = 0 AS is_first,
           CASE WHEN first(earlier.newest ORDER BY earlier.delivered_at) IS NOT NULL
                THEN max(earlier.newest) END AS watermark
    FROM deliveries AS this
    LEFT JOIN deliveries AS earlier
        ON earlier.tenant = this.tenant AND earlier.delivered_at < this.delivered_at
    GROUP BY 1, 2
)
SELECT tenant, customer_id, email, full_name, plan_tier, signup_date, _loaded_at, sales_zone
FROM typed JOIN marks USING (tenant, delivered_at)
WHERE is_first OR _loaded_at > watermark
QUALIFY customer_id IS NULL
     OR delivered_at = max(delivered_at) OVER (PARTITION BY tenant, customer_id)
