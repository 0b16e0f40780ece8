SELECT dataset, geom_layer, osm_id, count(*) AS n_records,
       sum(if(geom_layer = 'point', 0, len(flatten(geom.pieces))))::BIGINT AS n_rings,
       sum(len(flatten(geom.pieces)) - len(geom.pieces))::BIGINT AS n_holes, sum(len(xs))::BIGINT AS n_vertices,
       min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax,
       max(nullif(trim(list_max([
           left(name, n) FOR n IN range(length(name) + 1) IF strlen(left(name, n)) <= 254
       ]), ' '), '')) AS max_name
FROM projected_features
WHERE osm_id IS NOT NULL
GROUP BY ALL
