SELECT 'buildings' AS theme, osm_id, name, building AS feature_class, n_vertices
FROM distinct_features WHERE geom_layer = 'polygon' AND building IS NOT NULL
UNION ALL
SELECT if(place IS NULL, 'points', 'places'), osm_id, name, place, n_vertices
FROM distinct_features WHERE geom_layer = 'point'
UNION ALL
SELECT 'roads', osm_id, name, highway, n_vertices
FROM distinct_features WHERE geom_layer = 'line' AND highway IS NOT NULL
UNION ALL
SELECT 'railways', osm_id, name, railway, n_vertices
FROM distinct_features WHERE geom_layer = 'line' AND railway IS NOT NULL
