SELECT e.dataset,
       count(*) FILTER (element_type = 'node') AS n_nodes,
       count(*) FILTER (element_type = 'way' AND p.id IS NOT NULL) AS ways_kept,
       count(*) FILTER (element_type = 'way' AND p.id IS NULL) AS ways_deleted,
       count(*) FILTER (element_type = 'relation' AND NOT orphan_by_id) AS relations_kept,
       count(*) FILTER (element_type = 'relation' AND orphan_by_id) AS relations_deleted
FROM elements e
LEFT JOIN paths p ON (p.dataset, p.id) = (e.dataset, e.id)
LEFT JOIN relation_support r ON (r.dataset, r.id) = (e.dataset, e.id)
GROUP BY e.dataset
