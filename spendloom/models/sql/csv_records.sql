-- Every data line with its six values in the feed's order, and the reason if it is rejected.
-- uses: csv_lines
WITH located AS (
    SELECT line.*, head.fields AS header,
           [nullif(line.fields[list_position(head.fields, name)], '') FOR name IN line.expected]
               AS cells,
           line.delivered_at = max(line.delivered_at) OVER (PARTITION BY tenant, feed) AS is_latest
    FROM csv_lines AS line
    LEFT JOIN (SELECT * FROM csv_lines WHERE line_no = 1) AS head
        USING (tenant, feed, delivered_at, file_name)
)
SELECT *,
       CASE
           WHEN header IS NULL OR list_unique(header) < len(header)
                OR NOT list_has_all(header, expected) THEN 'header'
           WHEN fields IS NULL OR len(fields) <> len(header) THEN 'shape'
           WHEN feed = 'customers' THEN CASE
               WHEN NOT regexp_full_match(cells[1], '-?\d{1,18}')
                 OR NOT regexp_full_match(cells[6], '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
                 OR cells[6] < '0001'
                 OR (cells[6] IS NOT NULL AND TRY_CAST(cells[6] AS TIMESTAMP) IS NULL)
               THEN 'value' END
           WHEN NOT regexp_full_match(cells[4], '-?\d{1,18}')
             OR NOT regexp_full_match(cells[5], '-?\d{1,18}')
             OR NOT regexp_full_match(cells[6], '-?\d{1,18}(\.\d+)?')
             OR (feed = 'meta' AND cells[6] LIKE '%.%') THEN 'value'
       END AS reason
FROM located
WHERE line_no > 1 AND line_text <> ''
