SELECT DISTINCT geom_layer, tag_key || '=' || tag_value AS tag FROM profiled_tags
