WITH pointers AS (
    SELECT dataset, 'way' AS element_type, id, 'node' AS type, node_id AS ref, place_no FROM way_nodes
    UNION ALL SELECT dataset, 'relation', id, type, ref, place_no FROM members
),
checked AS (
    SELECT p.*, NOT coalesce(list_contains(holders, p.dataset), false) AS is_missing, holders
    FROM pointers p
    LEFT JOIN (SELECT element_type AS type, id AS ref, list(dataset) AS holders FROM elements GROUP BY ALL)
        USING (type, ref)
)
SELECT dataset, element_type, id, count(*)::INT AS n_refs, (count(*) FILTER (is_missing))::INT AS n_missing,
       (count(holders) FILTER (is_missing))::INT AS n_elsewhere,
       (min(place_no) FILTER (is_missing))::INT AS first_missing_pos
FROM checked GROUP BY ALL HAVING n_missing > 0
