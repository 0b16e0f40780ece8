WITH features AS (
    SELECT 'point' AS geom_layer, * FROM layer_points
    UNION ALL BY NAME SELECT 'line' AS geom_layer, * FROM layer_lines
    UNION ALL BY NAME SELECT 'polygon' AS geom_layer, * FROM layer_polygons
),
distinct_features AS (
    SELECT *, len(flatten(flatten(geom.pieces)))::INT AS n_vertices
    FROM (SELECT DISTINCT * EXCLUDE (dataset) FROM features)
),
numbered_features AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM features
),
projected_features AS (
    SELECT *, flatten(flatten(geom.pieces)) AS points, [6378137 * radians(p.x) FOR p IN points] AS xs,
           [6378137 * ln(tan(pi() / 4 + radians(least(greatest(p.y, -85.0511), 85.0511)) / 2)) FOR p IN points] AS ys
    FROM numbered_features
),
all_tags AS (
    SELECT row_no, dataset, geom_layer, osm_id, tag_value,
           regexp_replace(tag_column, '^(addr|generator|tower)_', '\1:') AS tag_key
    FROM (
        UNPIVOT (SELECT * EXCLUDE (geom, z_order, way_area) FROM numbered_features)
        ON COLUMNS(* EXCLUDE (row_no, dataset, geom_layer, osm_id)) INTO NAME tag_column VALUE tag_value
    )
),
profiled_tags AS (
    SELECT * FROM all_tags
    WHERE tag_key NOT LIKE 'addr:%' AND tag_key NOT IN ('layer', 'name', 'population', 'ref', 'width')
),
value_counts AS (
    SELECT geom_layer, tag_key, tag_value, sum(n)::BIGINT AS n_total, max(n) AS n_best
    FROM (SELECT dataset, geom_layer, tag_key, tag_value, count(osm_id) AS n FROM profiled_tags GROUP BY ALL)
    GROUP BY ALL
),
layer_tags AS (
    SELECT geom_layer, tag_key, place_no,
           tag_key NOT LIKE 'addr:%' AND tag_key NOT IN ('layer', 'name', 'population', 'ref', 'width') AS is_profiled
    FROM unnest(['point', 'line', 'polygon']) AS layers(geom_layer), unnest(regexp_split_to_array(
        'access addr:housename addr:housenumber addr:interpolation admin_level aerialway aeroway amenity area barrier
        bicycle brand bridge boundary building capital construction covered culvert cutting denomination disused ele
        embankment foot generator:source harbour highway historic horse intermittent junction landuse layer leisure
        lock man_made military motorcar name natural office oneway operator place poi population power power_source
        public_transport railway ref religion route service shop sport surface toll tourism tower:type tracktype
        tunnel water waterway wetland width wood', '\s+')) WITH ORDINALITY AS names(tag_key, place_no)
    WHERE if(geom_layer = 'point', tag_key != 'tracktype', tag_key NOT IN ('capital', 'ele', 'poi'))
),
elements AS (
    SELECT 'node' AS element_type, * FROM map_nodes
    UNION ALL BY NAME SELECT 'way' AS element_type, * FROM map_ways
    UNION ALL BY NAME SELECT 'relation' AS element_type, * FROM map_relations
),
element_tags AS (
    SELECT e.dataset, e.element_type, e.id, entry.key AS tag_key, entry.value AS tag_value,
           t.tag_key IS NOT NULL AS is_kept
    FROM (SELECT dataset, element_type, id, unnest(map_entries(tags)) AS entry FROM elements) e
    LEFT JOIN layer_tags t ON t.tag_key = entry.key AND t.geom_layer = if(e.element_type = 'node', 'point', 'line')
),
way_nodes AS (
    SELECT dataset, id, unnest(nodes) AS node_id, generate_subscripts(nodes, 1) AS place_no FROM map_ways
),
members AS (
    SELECT dataset, id, unnest(members, recursive := true), generate_subscripts(members, 1) AS place_no
    FROM map_relations
),
paths AS (
    SELECT w.dataset, w.id, list({'id': n.id, 'x': n.lon, 'y': n.lat} ORDER BY place_no) AS path
    FROM way_nodes w JOIN map_nodes n ON n.dataset = w.dataset AND n.id = w.node_id
    GROUP BY ALL
),
drawn_ways AS (
    SELECT *, coalesce(
        len(path) >= 4 AND path[1].id = path[-1].id AND tags['natural'] IS DISTINCT FROM 'coastline'
        AND (tags['area'] = 'yes' OR tags['area'] IS DISTINCT FROM 'no' AND list_has_any(map_keys(tags), [
            'aeroway', 'amenity', 'building', 'harbour', 'historic', 'landuse', 'leisure', 'man_made', 'military',
            'natural', 'office', 'place', 'power', 'public_transport', 'shop', 'sport', 'tourism', 'water',
            'waterway', 'wetland'])), false) AS is_polygon
    FROM map_ways JOIN paths USING (dataset, id)
    SEMI JOIN (FROM element_tags WHERE is_kept AND element_type = 'way') USING (dataset, id)
    WHERE len(path) >= 2
),
live_elements AS (
    SELECT dataset, 'node' AS type, id FROM map_nodes UNION ALL SELECT dataset, 'way', id FROM paths
),
relation_support AS (
    SELECT r.dataset, r.id, any_value(len(r.members))::INT AS n_refs, count(l.id) = 0 AS orphan_by_id,
           count(*) FILTER (l.type = m.type) = 0 AS orphan_by_type
    FROM map_relations r
    LEFT JOIN members m USING (dataset, id)
    LEFT JOIN live_elements l ON l.dataset = r.dataset AND l.id = m.ref
    GROUP BY r.dataset, r.id
),
pending AS (
    SELECT DISTINCT ON (change_no) c.* FROM map_changes c JOIN mirror_state s USING (dataset) WHERE seq > last_seq
),
deciding AS (
    FROM pending
    QUALIFY row_number() OVER (PARTITION BY dataset, element_type, id ORDER BY seq DESC, change_no DESC) = 1
),
merged AS (
    SELECT * FROM elements ANTI JOIN deciding USING (dataset, element_type, id)
    UNION ALL BY NAME SELECT * FROM deciding WHERE op != 'delete'
),
listed_diffs AS (
    SELECT area, translate(area, '/-', '__') AS dataset, url || number || '.osc.gz' AS diff_url, fetched_at,
           (replace(url[-8:], '/', '') || number)::BIGINT AS seq
    FROM (
        SELECT *, unnest(regexp_extract_all(html, '<[aA]\s(?:[^>]*\s)?(?i:href)=["''](\d{3})\.osc\.gz["'']', 1))
            AS number
        FROM feed_pages WHERE regexp_matches(url, '/\d{3}/\d{3}/$')
    )
)
