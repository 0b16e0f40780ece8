WITH taken AS (
    SELECT geom_layer, first_row AS row_no, count(*) OVER (PARTITION BY geom_layer) AS n_features
    FROM (SELECT * EXCLUDE (dataset, row_no), min(row_no) AS first_row FROM numbered_features GROUP BY ALL)
    WHERE osm_id IS NOT NULL
),
items AS (
    SELECT taken.*, tag_key || '=' || tag_value AS tag, count(*) OVER (PARTITION BY taken.geom_layer, tag) AS n
    FROM taken JOIN profiled_tags USING (row_no)
)
SELECT a.geom_layer, a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both * a.n_features / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.row_no = b.row_no AND a.tag < b.tag
GROUP BY a.geom_layer, a.tag, b.tag, a.n, b.n, a.n_features
HAVING n_both >= 2 AND n_both * 1000 >= a.n_features
