-- Faulty rows per platform and day of loading.
-- uses: ad_rows
SELECT platform, _loaded_at::DATE AS load_day, count(*) AS row_count,
       count(*) - count(campaign_id) AS null_id_rows, count(*) - count(raw_date) AS null_date_rows,
       count(*) FILTER (impressions IS NULL OR clicks IS NULL OR raw_amount IS NULL)
           AS null_measure_rows,
       count(*) FILTER (NOT convertible) AS unconverted_rows,
       count(*) FILTER (raw_amount < 0) AS negative_rows,
       if(null_id_rows + null_date_rows + null_measure_rows + unconverted_rows + negative_rows = 0,
          'pass', 'fail') AS status
FROM ad_rows
GROUP BY platform, load_day
