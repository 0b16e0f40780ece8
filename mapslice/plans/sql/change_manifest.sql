SELECT area, diff_url, dataset, seq, min(fetched_at) AS first_seen FROM listed_diffs GROUP BY ALL
