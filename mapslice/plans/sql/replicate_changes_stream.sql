SELECT dataset, element_type, id, version,
       if(element_type = 'node', lon, NULL) AS lon, if(element_type = 'node', lat, NULL) AS lat,
       coalesce(CASE element_type WHEN 'way' THEN len(nodes) WHEN 'relation' THEN len(members) END, 0)::INT AS n_refs,
       coalesce(cardinality(tags), 0)::INT AS n_tags, coalesce(applied, last_seq) AS last_seq
FROM merged
LEFT JOIN mirror_state USING (dataset)
LEFT JOIN (SELECT dataset, max(seq) AS applied FROM pending GROUP BY dataset) USING (dataset)
