-- What each daily run loaded of each tenant's feeds.
-- uses: daily_deliveries, csv_records
WITH files AS (
    SELECT tenant, feed, delivered_at, list(DISTINCT file_name ORDER BY file_name) AS source_files
    FROM landing_lines
    GROUP BY ALL
),
counts AS (
    SELECT tenant, feed, delivered_at, count(*) - count(reason) AS loaded, count(reason) AS rejected,
           count(DISTINCT if(feed = 'customers', TRY_CAST(cells[1] AS BIGINT)::VARCHAR, cells[2]))
               FILTER (reason IS NULL) AS ids
    FROM csv_records
    GROUP BY ALL
),
tiers AS (
    SELECT tenant, feed, delivered_at, list(tier ORDER BY size DESC, tier) AS names,
           list(size ORDER BY size DESC, tier) AS sizes
    FROM (
        SELECT tenant, feed, delivered_at, cells[4] AS tier, count(*) AS size
        FROM csv_records
        WHERE feed = 'customers' AND reason IS NULL AND cells[4] IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT run_ts, tenant, feed, delivered_at, source_files, coalesce(loaded, 0) AS row_count,
       coalesce(rejected, 0) AS rejected_lines, coalesce(ids, 0) AS distinct_ids,
       coalesce(names, []) AS plan_tiers, coalesce(sizes, []) AS plan_rows
FROM daily_deliveries
JOIN files USING (tenant, feed, delivered_at)
LEFT JOIN counts USING (tenant, feed, delivered_at)
LEFT JOIN tiers USING (tenant, feed, delivered_at)
