SELECT dataset, geom_layer, osm_id, len(xs)::INT AS n_vertices,
       list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax,
       points[1].x AS back_lon, least(greatest(points[1].y, -85.0511), 85.0511) AS back_lat
FROM projected_features
