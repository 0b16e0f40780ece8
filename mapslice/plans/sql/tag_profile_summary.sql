SELECT geom_layer, coalesce(tag_key, '*') AS tag_key,
       count(*) FILTER (n_best >= 1) AS values_1, count(*) FILTER (n_best >= 10) AS values_10,
       count(*) FILTER (n_best >= 100) AS values_100, count(*) FILTER (n_best >= 1000) AS values_1000
FROM (FROM layer_tags LEFT JOIN value_counts USING (geom_layer, tag_key) WHERE is_profiled) AS counted
GROUP BY GROUPING SETS ((geom_layer, counted.tag_key), (geom_layer))
