SELECT dataset, geom_layer, osm_id, tag_key, tag_value FROM profiled_tags
