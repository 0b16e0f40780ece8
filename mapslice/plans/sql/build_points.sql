SELECT dataset, id AS osm_id, lon, lat, tags['name'] AS name, tags['place'] AS place, tags['amenity'] AS amenity, n_tags
FROM map_nodes
JOIN (
    SELECT dataset, id, count(*)::INT AS n_tags FROM element_tags WHERE is_kept AND element_type = 'node' GROUP BY ALL
) USING (dataset, id)
