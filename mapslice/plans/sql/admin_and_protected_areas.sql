SELECT geom_layer, osm_id, name, 'protected' AS area_kind, NULL::INT AS level_no, n_vertices
FROM distinct_features WHERE geom_layer != 'point' AND lower(trim(boundary, ' ')) IN ('protected_area', 'national_park')
UNION ALL
SELECT geom_layer, osm_id, name, 'administrative', admin_level::INT, n_vertices
FROM distinct_features
WHERE geom_layer != 'point' AND lower(trim(boundary, ' ')) = 'administrative'
  AND regexp_full_match(admin_level, ' *0?[0-6] *')
