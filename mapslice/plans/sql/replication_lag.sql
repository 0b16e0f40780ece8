SELECT area, dataset, latest_seq, last_seq,
       if(latest_seq < last_seq, 0, latest_seq - last_seq) AS diffs_behind,
       CASE WHEN last_seq IS NULL THEN 'import' WHEN diffs_behind > 0 THEN 'update' ELSE 'none' END AS next_action
FROM (SELECT DISTINCT area, translate(area, '/-', '__') AS dataset FROM feed_pages)
LEFT JOIN (SELECT area, max(seq) AS latest_seq FROM listed_diffs GROUP BY area) USING (area)
LEFT JOIN mirror_state USING (dataset)
