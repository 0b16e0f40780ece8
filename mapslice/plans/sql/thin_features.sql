SELECT dataset, geom_layer, osm_id,
       CASE culvert WHEN 'yes' THEN true END AS is_culvert,
       CASE lock WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_lock,
       intermittent IS DISTINCT FROM 'no' AS is_intermittent, toll IS DISTINCT FROM 'no' AS is_toll,
       intermittent != 'no' AS intermittent_or_null, toll != 'no' AS toll_or_null
FROM features
