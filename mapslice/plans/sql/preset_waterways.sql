SELECT dataset, geom_layer, osm_id, name, waterway, water, "natural" AS natural_tag
FROM features
WHERE waterway IS NOT NULL OR water IS NOT NULL OR "natural" ILIKE '%water%' OR "natural" ILIKE '%wadi%'
   OR bridge ILIKE '%aqueduct%' OR landuse ILIKE '%reservoir%'
