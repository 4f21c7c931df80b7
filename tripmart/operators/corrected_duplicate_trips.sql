-- uses: trip_surrogate_key, fact_trips
SELECT k.trip_id, CAST(k.n AS BIGINT) AS n_rows, f.tip_amount AS kept_tip
FROM (
    SELECT trip_id, count(*) AS n FROM trip_surrogate_key WHERE is_valid_trip GROUP BY trip_id HAVING count(*) > 1
) k
JOIN fact_trips f ON f.trip_id = k.trip_id
