SELECT dataset, element_type, id, n_changes, first_seq, d.seq AS final_seq,
       e.version AS old_version, d.version AS new_version,
       CASE WHEN op = 'delete' THEN if(e.version IS NULL, 'none', 'delete')
            ELSE if(e.version IS NULL, 'create', 'modify') END AS net_op
FROM (SELECT dataset, element_type, id, count(*) AS n_changes, min(seq) AS first_seq FROM pending GROUP BY ALL)
JOIN deciding d USING (dataset, element_type, id)
LEFT JOIN elements e USING (dataset, element_type, id)
