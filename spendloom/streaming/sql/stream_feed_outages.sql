-- Gaps of over 25 hours between the loads of a feed.
-- uses: ad_rows
SELECT platform, lag(_loaded_at) OVER (PARTITION BY platform ORDER BY _loaded_at) AS silent_from,
       _loaded_at AS resumed_at,
       date_diff('microsecond', silent_from, resumed_at) / 3.6e9 AS gap_hours,
       if(gap_hours > 49, 'error', 'warn') AS severity, count(*) AS catch_up_rows
FROM ad_rows
GROUP BY platform, _loaded_at
QUALIFY gap_hours > 25
