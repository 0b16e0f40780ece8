SELECT dataset, element_type, tag_key, entry.value AS tag_value, count(*) AS n_elements
FROM (SELECT dataset, element_type, unnest(map_entries(tags)) AS entry FROM merged)
JOIN layer_tags ON tag_key = entry.key AND geom_layer = if(element_type = 'node', 'point', 'line')
WHERE is_profiled
GROUP BY ALL
