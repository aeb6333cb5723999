-- Missing, added and moved columns per delivery.
-- uses: csv_lines
WITH files AS (
    SELECT tenant, feed, delivered_at, expected,
           coalesce(first(fields) FILTER (line_no = 1), []) AS header
    FROM csv_lines
    GROUP BY tenant, feed, delivered_at, file_name, expected
),
names AS (SELECT *, unnest(list_distinct(expected || header)) AS column_name FROM files)
SELECT tenant, feed, delivered_at, column_name,
       CASE WHEN NOT list_contains(header, column_name) THEN 'missing'
            WHEN NOT list_contains(expected, column_name) THEN 'added' ELSE 'moved' END AS drift,
       count(*) AS file_count
FROM names
WHERE list_position(header, column_name) IS DISTINCT FROM list_position(expected, column_name)
GROUP BY ALL
