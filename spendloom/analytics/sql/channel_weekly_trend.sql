-- Spend per channel and ISO week.
-- uses: dated_spend
WITH weeks AS (
    SELECT platform, date_trunc('week', spend_date)::DATE AS week_start,
           sum(spend_usd)::DECIMAL(18, 2) AS spent
    FROM dated_spend
    GROUP BY ALL
)
SELECT this.platform, this.week_start, isoyear(this.week_start)::INTEGER AS iso_year,
       week(this.week_start)::INTEGER AS iso_week, channel_group, this.spent AS spend_usd,
       if(sum(this.spent) OVER both_platforms > 0,
          this.spent::DOUBLE / (sum(this.spent) OVER both_platforms)::DOUBLE, 0) AS spend_share,
       earlier.spent AS previous_spend_usd,
       (this.spent - earlier.spent)::DECIMAL(18, 2) AS spend_change_usd
FROM weeks AS this
LEFT JOIN channel_mapping USING (platform)
LEFT JOIN weeks AS earlier
    ON earlier.platform = this.platform AND earlier.week_start = this.week_start - 7
WINDOW both_platforms AS (PARTITION BY this.week_start)
