-- uses: trip_surrogate_key
SELECT trip_id AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM trip_surrogate_key WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
