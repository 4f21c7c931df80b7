SELECT
    CAST(d AS DATE) AS date_day,
    CAST(year(d) AS INTEGER) AS year,
    CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%B') AS month_name,
    CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(dayofweek(d) AS INTEGER) AS day_of_week,
    dayofweek(d) IN (0, 6) AS is_weekend,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d) s
