SELECT dataset, 'way' AS element_type, id, len(nodes)::INT AS n_refs, true AS orphan_by_id, true AS orphan_by_type
FROM map_ways ANTI JOIN paths USING (dataset, id)
UNION ALL
SELECT dataset, 'relation', id, n_refs, orphan_by_id, orphan_by_type
FROM relation_support WHERE orphan_by_id OR orphan_by_type
