SELECT request_no, boundary_id, area_level, name, country
FROM boundaries
JOIN (
    VALUES (1, 'region', 'LAKES & UPLANDS', NULL), (2, 'country', 'tavrenia', NULL),
           (3, 'country', 'île d''orvey', NULL), (4, 'country', '%dulme_h', NULL),
           (5, 'province', 'high marches', NULL), (6, 'province', 'high marches', 'olm%')
) AS requests(request_no, area_level, name_pattern, country_pattern) USING (area_level)
WHERE name ILIKE name_pattern AND (country_pattern IS NULL OR country ILIKE country_pattern)
