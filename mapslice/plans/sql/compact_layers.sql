SELECT dataset, geom_layer, osm_id, name, z_order, coalesce(n_tags, 0)::INT AS n_tags,
       len(flatten(flatten(geom.pieces)))::INT AS n_vertices
FROM numbered_features LEFT JOIN (SELECT row_no, count(*) AS n_tags FROM all_tags GROUP BY row_no) USING (row_no)
