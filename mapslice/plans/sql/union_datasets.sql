SELECT geom_layer, osm_id, name, len(flatten(flatten(geom.pieces)))::INT AS n_vertices, n_rows, datasets
FROM (
    SELECT * EXCLUDE (dataset), count(*) AS n_rows, string_agg(DISTINCT dataset, ',' ORDER BY dataset) AS datasets
    FROM features GROUP BY ALL
)
