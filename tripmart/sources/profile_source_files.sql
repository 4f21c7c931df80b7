-- One row per delivery and header column.
SELECT
    d.source_file,
    CAST(d.delivery_id AS BIGINT) AS delivery_id,
    CAST(coalesce(y.n, 0) + coalesce(g.n, 0) AS BIGINT) AS rows,
    CAST(len(d.column_names) AS INTEGER) AS n_columns,
    CAST(d.i AS INTEGER) AS ordinal,
    d.column_names[d.i] AS column_name,
    d.column_types[d.i] AS dtype
FROM (
    SELECT *, unnest(range(1, len(column_names) + 1)) AS i FROM file_deliveries
) d
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM yellow_tripdata GROUP BY 1) y ON y.delivery_id = d.delivery_id
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM green_tripdata GROUP BY 1) g ON g.delivery_id = d.delivery_id
