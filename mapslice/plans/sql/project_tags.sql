SELECT dataset, element_type, id,
       (count(*) FILTER (is_kept))::INT AS n_kept, (count(*) FILTER (NOT is_kept))::INT AS n_dropped,
       min(tag_value) FILTER (is_kept AND tag_key = 'highway') AS highway,
       min(tag_value) FILTER (is_kept AND tag_key = 'ele') AS ele,
       min(tag_value) FILTER (is_kept AND tag_key = 'tracktype') AS tracktype,
       min(tag_value) FILTER (is_kept AND tag_key = 'tower:type') AS tower_type,
       string_agg(tag_key || '=' || tag_value, '|' ORDER BY tag_key) FILTER (is_kept) AS tag_text
FROM element_tags GROUP BY ALL HAVING n_kept > 0
