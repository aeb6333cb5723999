-- Figures for every column of the three raw tables. Adding 0 makes a negative zero plain zero.
WITH declared AS (
    SELECT table_name, unnest(names) AS column_name, unnest(range(1, 8)) AS place, text_places
    FROM (VALUES
        ('meta_ads_spend', ['date', 'campaign_id', 'campaign_name', 'impressions', 'clicks',
                            'spend_cents', '_loaded_at'], [1, 2, 3]),
        ('google_ads_spend', ['report_date', 'ad_group_id', 'ad_group_name', 'imps', 'clks',
                              'cost_usd', '_loaded_at'], [1, 2, 3]),
        ('customer_snapshots', ['customer_id', 'email', 'full_name', 'plan_tier', 'signup_date',
                                '_loaded_at', 'run_ts'], [2, 3, 4, 5])
    ) AS sources(table_name, names, text_places)
),
records AS (
    SELECT 'meta_ads_spend' AS table_name,
           [date, campaign_id, campaign_name, impressions::VARCHAR, clicks::VARCHAR,
            spend_cents::VARCHAR, _loaded_at::VARCHAR] AS cells
    FROM meta_ads_spend
    UNION ALL
    SELECT 'google_ads_spend', [report_date, ad_group_id, ad_group_name, imps::VARCHAR,
                                clks::VARCHAR, (cost_usd + 0)::VARCHAR, _loaded_at::VARCHAR]
    FROM google_ads_spend
    UNION ALL
    SELECT 'customer_snapshots', [customer_id::VARCHAR, email, full_name, plan_tier, signup_date,
                                  _loaded_at::VARCHAR, run_ts::VARCHAR]
    FROM customer_snapshots
),
frequencies AS (
    SELECT table_name, place, cell, count(*) AS times
    FROM (SELECT table_name, unnest(range(1, 8)) AS place, unnest(cells) AS cell FROM records)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(times), 0)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(times) FILTER (cell IS NOT NULL), 0) AS top_count,
       sum(if(cell = '', times, 0)) FILTER (place IN text_places)::BIGINT AS empty_count,
       max(length(cell)) FILTER (place IN text_places)::INTEGER AS max_length
FROM declared LEFT JOIN frequencies USING (table_name, place)
GROUP BY table_name, column_name
