SELECT dataset, geom_layer, osm_id, count(*) AS n_records, sum(len(geom.pieces))::BIGINT AS n_pieces,
       sum(len(xs))::BIGINT AS n_vertices, coalesce(sum(n_filled), 0)::BIGINT AS n_tags,
       min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax,
       max(name) AS max_name
FROM projected_features LEFT JOIN (SELECT row_no, count(*) AS n_filled FROM all_tags GROUP BY row_no) USING (row_no)
WHERE osm_id IS NOT NULL
GROUP BY ALL
