SELECT dataset, count(DISTINCT seq) AS n_diffs, coalesce(s.since_cleanup, 0) + n_diffs >= 5 AS is_due,
       if(is_due, 0, coalesce(s.since_cleanup, 0) + n_diffs) AS since_cleanup
FROM mirror_state s LEFT JOIN pending USING (dataset)
GROUP BY dataset, s.since_cleanup
