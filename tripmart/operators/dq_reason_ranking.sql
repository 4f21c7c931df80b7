-- uses: dq_rejection_reasons
SELECT rejection_reason, trip_count,
    CAST(row_number() OVER (ORDER BY trip_count DESC, rejection_reason) AS INTEGER) AS rank
FROM dq_rejection_reasons WHERE taxi_type = 'yellow'
