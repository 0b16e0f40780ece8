WITH newest AS (
    FROM elements QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC, dataset) = 1
)
SELECT uid, count(*) FILTER (element_type = 'node') AS n_nodes, count(*) FILTER (element_type = 'way') AS n_ways,
       count(*) FILTER (element_type = 'relation') AS n_relations, count(*) FILTER (cardinality(tags) > 0) AS n_tagged,
       min(edited_at) AS first_edit, max(edited_at) AS last_edit,
       count(DISTINCT floor(epoch(edited_at) / 86400))::INT AS edit_days,
       count(*) / (SELECT count(*) FROM newest) AS element_share
FROM newest WHERE uid IS NOT NULL GROUP BY uid
