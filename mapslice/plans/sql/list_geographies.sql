SELECT DISTINCT area_level, name, if(area_level = 'province', country, NULL) AS country
FROM boundaries WHERE name IS NOT NULL
