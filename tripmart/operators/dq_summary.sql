-- uses: quality_flags
SELECT
    taxi_type,
    month,
    CAST(total AS BIGINT) AS total_trips,
    CAST(clean AS BIGINT) AS clean_trips,
    CAST(total - clean AS BIGINT) AS rejected_trips,
    CAST(CAST(((total - clean) * 20000 + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS rejection_rate_pct
FROM (
    SELECT
        taxi_type,
        CAST(date_trunc('month', CAST(pickup_datetime AS DATE)) AS DATE) AS month,
        count(*) AS total,
        count(*) FILTER (WHERE is_valid_trip) AS clean
    FROM quality_flags
    GROUP BY 1, 2
) s
