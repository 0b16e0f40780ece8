SELECT geom_layer, osm_id, name, capital, tracktype, len(geom.pieces)::INT AS n_members FROM distinct_features
