WITH by_level(preset, wanted) AS (
    VALUES ('boundaries_national', [2]), ('countryborders', [2]), ('maindomesticboundaries', [3, 4, 5, 6])
    UNION ALL SELECT 'boundaries_lvl' || n, [n] FROM range(3, 11) AS levels(n)
),
tested AS (
    SELECT dataset, geom_layer, osm_id, admin_level, boundary,
           regexp_matches(boundary, '(?i)administrative|political') AS is_admin,
           [n FOR n IN range(2, 12) IF contains(admin_level, n::VARCHAR)] AS found
    FROM features
)
SELECT preset, dataset, geom_layer, osm_id, admin_level FROM tested, by_level
WHERE admin_level IS NOT NULL AND (is_admin OR len(found) > 0) AND list_has_all(wanted, found)
UNION ALL
SELECT 'boundaries', dataset, geom_layer, osm_id, admin_level FROM tested WHERE boundary IS NOT NULL
UNION ALL
SELECT 'alldomesticboundaries', dataset, geom_layer, osm_id, admin_level FROM tested
WHERE is_admin OR regexp_matches(admin_level, '[0-9]')
