SELECT dataset, geom_layer, tag_key, tag_value, count(osm_id) AS n_rows, count(DISTINCT osm_id) AS n_ids
FROM profiled_tags GROUP BY ALL
