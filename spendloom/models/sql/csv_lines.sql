-- The lines of the known feeds with their unquoted fields, which are null if malformed.
SELECT *,
       CASE feed
           WHEN 'meta' THEN
               ['date', 'campaign_id', 'campaign_name', 'impressions', 'clicks', 'spend_cents']
           WHEN 'google' THEN
               ['report_date', 'ad_group_id', 'ad_group_name', 'imps', 'clks', 'cost_usd']
           ELSE ['customer_id', 'email', 'full_name', 'plan_tier', 'signup_date', '_loaded_at']
       END AS expected,
       CASE WHEN line_text <> ''
             AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM landing_lines
WHERE feed IN ('meta', 'google', 'customers')
