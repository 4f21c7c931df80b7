-- uses: check_source_schema, current_deliveries
-- Every delivery's status and row count.
SELECT
    CAST(d.delivery_id AS BIGINT) AS delivery_id,
    d.source_file,
    split_part(regexp_extract(d.source_file, '[^/]*$'), '_', 1) AS fleet,
    split_part(regexp_replace(regexp_extract(d.source_file, '[^/]*$'), '\.[^.]*$', ''), '_', -1) AS month,
    d.delivered_at,
    CASE
        WHEN d.delivery_id IN (SELECT delivery_id FROM check_source_schema) THEN 'refused'
        WHEN d.delivery_id IN (SELECT delivery_id FROM current_deliveries) THEN 'current'
        ELSE 'superseded'
    END AS status,
    CAST(coalesce(y.n, 0) + coalesce(g.n, 0) AS BIGINT) AS rows
FROM file_deliveries d
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM yellow_tripdata GROUP BY 1) y ON y.delivery_id = d.delivery_id
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM green_tripdata GROUP BY 1) g ON g.delivery_id = d.delivery_id
