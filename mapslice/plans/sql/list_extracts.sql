WITH areas AS (
    SELECT area_level, lower(name) AS area_name, if(area_level = 'province', lower(country), '') AS area_country,
           count(*)::INT AS n_boundaries
    FROM boundaries WHERE area_name IS NOT NULL AND area_country IS NOT NULL GROUP BY ALL
),
named AS (
    SELECT *, array_to_string([
        replace(regexp_replace(replace(part, '&', 'and'), '[[:punct:]]', '', 'g'), ' ', '-')
        FOR part IN if(area_level = 'province', [area_country, area_name], [area_name])
    ], '_') AS stem
    FROM areas
)
SELECT area_level, area_name, area_country, stem, n_boundaries,
       count(*) OVER (PARTITION BY area_level, area_country, stem) > 1 OR stem = ''
           OR regexp_matches(area_country, '[/\\]|^\.\.?$') AS refused
FROM named
