-- The reporting calendar.
SELECT day::DATE AS date_key, day::DATE AS date_day, year(day)::INTEGER AS year,
       quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       week(day)::INTEGER AS iso_week, dayofweek(day)::INTEGER AS day_of_week,
       isodow(day) > 5 AS is_weekend
FROM generate_series(DATE '2024-01-01', DATE '2026-12-30', INTERVAL 1 DAY) AS days(day)
