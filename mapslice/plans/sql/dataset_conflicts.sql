WITH described AS (
    SELECT geom_layer, osm_id, dataset, coalesce(tags, []) AS tags, geom, z_order, way_area
    FROM numbered_features
    LEFT JOIN (SELECT row_no, list([tag_key, tag_value] ORDER BY tag_key) AS tags FROM all_tags GROUP BY row_no)
        USING (row_no)
    WHERE osm_id IS NOT NULL
),
per_dataset AS (
    SELECT geom_layer, osm_id, dataset, list_sort(list(DISTINCT tags)) AS tag_set,
           list_sort(list(DISTINCT geom)) AS geom_set, list((tags, geom, z_order, way_area)) AS variants
    FROM described GROUP BY ALL
)
SELECT geom_layer, osm_id, count(*)::INT AS n_datasets, list_unique(flatten(list(variants)))::INT AS n_variants,
       count(DISTINCT tag_set) > 1 AS tags_differ, count(DISTINCT geom_set) > 1 AS geometry_differs
FROM per_dataset GROUP BY ALL HAVING tags_differ OR geometry_differs
