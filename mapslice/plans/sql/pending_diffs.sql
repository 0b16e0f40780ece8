SELECT dataset, seq, min(diff_url) AS diff_url,
       row_number() OVER (PARTITION BY dataset ORDER BY seq)::INT AS apply_order,
       seq - last_seq = apply_order AS ready
FROM listed_diffs JOIN mirror_state USING (dataset)
WHERE seq > last_seq
GROUP BY dataset, seq, last_seq
