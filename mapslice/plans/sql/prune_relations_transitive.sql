WITH RECURSIVE found(dataset, id, hops) USING KEY (dataset, id) AS (
    SELECT dataset, id, 0 FROM relation_support WHERE NOT orphan_by_type
    UNION ALL
    SELECT DISTINCT m.dataset, m.id, f.hops + 1
    FROM found f JOIN members m ON m.type = 'relation' AND m.dataset = f.dataset AND m.ref = f.id
    ANTI JOIN recurring.found seen ON seen.dataset = m.dataset AND seen.id = m.id
)
SELECT dataset, id AS relation_id, hops, hops IS NOT NULL AS kept FROM map_relations LEFT JOIN found USING (dataset, id)
