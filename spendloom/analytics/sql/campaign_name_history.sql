-- Type 2 history of campaign names.
-- uses: spend_rows
WITH named AS (
    SELECT platform, campaign_id, spend_date, max(campaign_name) AS name
    FROM spend_rows
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND spend_date IS NOT NULL
    GROUP BY ALL
),
opening AS (
    SELECT *
    FROM named
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY platform, campaign_id
                                                  ORDER BY spend_date)
)
SELECT platform, campaign_id, (row_number() OVER in_order)::INTEGER AS version_no,
       name AS campaign_name, spend_date AS valid_from, lead(spend_date) OVER in_order AS valid_to
FROM opening
WINDOW in_order AS (PARTITION BY platform, campaign_id ORDER BY spend_date)
