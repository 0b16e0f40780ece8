SELECT dataset, element_type, id, version, edited_at, uid,
       if(element_type = 'node', lon, NULL) AS lon, if(element_type = 'node', lat, NULL) AS lat,
       coalesce(CASE element_type
           WHEN 'way' THEN array_to_string(nodes, ',')
           WHEN 'relation' THEN array_to_string([concat(m.type, ':', m.ref, ':', m.role) FOR m IN members], ',')
       END, '') AS ref_text,
       coalesce(array_to_string([t.key || '=' || t.value FOR t IN list_sort(map_entries(tags))], '|'), '') AS tag_text
FROM merged
