SELECT *, first(tag_value) OVER (PARTITION BY tag_key, folded ORDER BY n_rows DESC, tag_value) AS preferred
FROM (
    SELECT tag_key, tag_value, replace(lower(trim(tag_value, ' ')), ' ', '_') AS folded, count(*) AS n_rows
    FROM profiled_tags GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY tag_key, folded) > 1
