WITH tested AS (
    SELECT dataset, geom_layer, osm_id, highway, disused,
           (railway IS NOT NULL OR regexp_matches(highway, '(?i)cycleway|bridleway|footway|pedestrian|dummy')
               OR disused ILIKE '%yes%') IS NOT true AS is_allowed,
           regexp_matches(highway, '(?i)motorway|trunk|primary|secondary|tertiary') IS true AS is_main,
           (highway IS NOT NULL OR regexp_matches(tracktype, '(?i)grade[1-5]') OR route ILIKE '%road%'
               OR regexp_matches(surface, '(?is)paved|asphalt|cobblestone|concrete|paving.stones|metal')
               OR regexp_matches(bridge, '(?is)culvert|low.water.crossing|viaduct|covered|yes|suspension|movable')
               OR regexp_matches(tunnel, '(?is)yes|building.passage')) IS true AS is_road
    FROM features
)
FROM (
    SELECT 'roads' AS preset, dataset, geom_layer, osm_id, highway,
           highway IS NOT NULL AS kept_by_default, is_road AND is_allowed AS kept_as_documented
    FROM tested
    UNION ALL
    SELECT 'mainroads', dataset, geom_layer, osm_id, highway,
           is_main AND is_allowed AND disused IS NOT NULL, is_main AND is_allowed
    FROM tested
)
WHERE kept_by_default OR kept_as_documented
