-- Every rejected line of every delivery.
-- uses: csv_records
SELECT tenant, feed, delivered_at, file_name, line_no, line_text, reason
FROM csv_records
WHERE reason IS NOT NULL
