WITH RECURSIVE links AS (
    SELECT DISTINCT m.dataset, m.id, m.ref
    FROM members m JOIN map_relations r ON m.type = 'relation' AND (r.dataset, r.id) = (m.dataset, m.ref)
),
reach(dataset, id, ref, depth) USING KEY (dataset, id, ref) AS (
    SELECT dataset, id, id, 0 FROM map_relations
    UNION ALL
    SELECT DISTINCT r.dataset, r.id, l.ref, r.depth + 1
    FROM reach r JOIN links l ON l.dataset = r.dataset AND l.id = r.ref
    ANTI JOIN recurring.reach seen ON seen.dataset = r.dataset AND seen.id = r.id AND seen.ref = l.ref
)
SELECT r.dataset, r.id AS relation_id, count(DISTINCT r.ref) - 1 AS n_descendants, max(depth) AS max_depth,
       count(*) FILTER (m.type = 'relation' AND m.ref = r.id) > 0 AS in_cycle, count(DISTINCT w.id) AS n_ways
FROM reach r
LEFT JOIN members m ON m.dataset = r.dataset AND m.id = r.ref
LEFT JOIN map_ways w ON w.dataset = r.dataset AND w.id = if(m.type = 'way', m.ref, NULL)
GROUP BY r.dataset, r.id
