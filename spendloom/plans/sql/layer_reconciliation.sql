-- Where each platform's rows and dollars go between raw and mart.
-- uses: ad_rows, fact_rows, dim_campaign, dim_date
WITH fanned AS (
    SELECT fact_rows.platform, sum(spend_usd) AS fanned_usd
    FROM fact_rows JOIN dim_campaign USING (campaign_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT platform, count(convertible) AS raw_rows,
       count(*) FILTER (NOT convertible) AS unconverted_rows,
       count(*) FILTER (convertible AND spend_date IS NULL) AS undated_rows,
       count(spend_date) FILTER (convertible AND date_key IS NULL) AS off_calendar_rows,
       count(date_key) FILTER (convertible) AS reported_rows,
       coalesce(sum(spend_usd) FILTER (convertible), 0)::DECIMAL(18, 2) AS staged_spend_usd,
       coalesce(sum(spend_usd) FILTER (convertible AND date_key IS NOT NULL), 0)::DECIMAL(18, 2)
           AS reported_spend_usd,
       coalesce(max(fanned_usd), 0)::DECIMAL(18, 2) AS fanned_spend_usd
FROM (VALUES ('meta'), ('google')) AS platforms(platform)
LEFT JOIN ad_rows USING (platform)
LEFT JOIN fanned USING (platform)
LEFT JOIN dim_date ON date_key = spend_date
GROUP BY platform
