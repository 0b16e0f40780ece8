SELECT dataset, id AS osm_id, tags['name'] AS name, tags['highway'] AS highway, len(path)::INT AS n_vertices,
       (len(nodes) - len(path))::INT AS n_missing, path[1].x AS start_lon, path[1].y AS start_lat,
       list_sum([
           sqrt((e[1].x - e[2].x) ** 2 + (e[1].y - e[2].y) ** 2) FOR e IN list_zip(path[:-2], path[2:])
       ]) AS length_deg
FROM drawn_ways WHERE NOT is_polygon
