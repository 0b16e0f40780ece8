SELECT geom_layer, tag_key, dense_rank() OVER (PARTITION BY geom_layer ORDER BY place_no)::INT AS column_no,
       count(tag_value) OVER (PARTITION BY geom_layer, tag_key ORDER BY tag_value)::INT AS row_no, tag_value
FROM layer_tags LEFT JOIN (FROM value_counts WHERE n_best >= 10) USING (geom_layer, tag_key)
WHERE is_profiled
