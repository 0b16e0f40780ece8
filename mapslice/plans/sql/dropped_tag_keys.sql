WITH dropped AS (
    SELECT *, NOT bool_or(is_kept) OVER (PARTITION BY dataset, element_type, id) AS is_lost
    FROM element_tags QUALIFY NOT is_kept
),
top AS (
    SELECT element_type, tag_key, first(tag_value ORDER BY n DESC, tag_value) AS top_value
    FROM (SELECT element_type, tag_key, tag_value, count(DISTINCT id) AS n FROM dropped GROUP BY ALL) GROUP BY ALL
)
SELECT element_type, tag_key, count(DISTINCT id) AS n_elements, count(DISTINCT tag_value) AS n_values,
       count(DISTINCT id) FILTER (is_lost) AS n_only_dropped, top_value
FROM dropped JOIN top USING (element_type, tag_key) GROUP BY ALL
