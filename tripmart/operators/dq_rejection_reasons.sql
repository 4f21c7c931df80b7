-- uses: rejected_trips
SELECT taxi_type, rejection_reason, CAST(count(*) AS BIGINT) AS trip_count
FROM (SELECT taxi_type, unnest(rejection_reasons) AS rejection_reason FROM rejected_trips) r
GROUP BY 1, 2
ORDER BY taxi_type, trip_count DESC, rejection_reason
