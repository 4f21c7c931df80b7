-- uses: fact_trips
SELECT trip_id, taxi_type FROM fact_trips WHERE taxi_type IS NOT NULL AND taxi_type NOT IN ('yellow', 'green')
