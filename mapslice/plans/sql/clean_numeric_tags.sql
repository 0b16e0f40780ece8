SELECT dataset, geom_layer, osm_id, tag_key, raw_value,
       CASE WHEN tag_key = 'population' AND regexp_full_match(raw_value, ' *(\d+|\d{1,3}([, ]\d{3})+) *')
            THEN regexp_replace(raw_value, '\D', '', 'g')::DOUBLE
            WHEN tag_key != 'population' AND regexp_full_match(raw_value, ' *-?\d+([.,]\d+)?( ?(?i:m|ft))? *')
            THEN regexp_extract(replace(raw_value, ',', '.'), '[-\d.]+')::DOUBLE * if(raw_value ILIKE '%ft%', 0.3048, 1)
       END AS clean_value
FROM (
    UNPIVOT (SELECT dataset, geom_layer, osm_id, population, width, ele FROM features)
    ON population, width, ele INTO NAME tag_key VALUE raw_value
)
