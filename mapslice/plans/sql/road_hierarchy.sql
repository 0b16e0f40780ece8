SELECT dataset, geom_layer, osm_id, regexp_replace(lower(trim(highway, ' ')), '_link$', '') AS road_class,
       list_position([
           'motorway', 'trunk', 'primary', 'secondary', 'tertiary', 'unclassified', 'residential', 'service', 'track'
       ], road_class) AS road_level,
       if(road_level = 9, list_position(['grade1', 'grade2', 'grade3', 'grade4', 'grade5'], tracktype), NULL)
           AS track_grade,
       surface, oneway, bicycle, width
FROM features WHERE geom_layer != 'point' AND road_level IS NOT NULL
