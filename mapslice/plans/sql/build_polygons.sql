WITH projected AS (
    SELECT *, [
        {'x': radians(p.x), 'y': ln(tan(pi() / 4 + radians(least(greatest(p.y, -85.0511), 85.0511)) / 2))} FOR p IN path
    ] AS ring, ring[1] AS o
    FROM drawn_ways WHERE is_polygon
)
SELECT dataset, id AS osm_id, tags['name'] AS name, tags['building'] AS building, len(path)::INT AS n_vertices,
       6378137.0 ** 2 / 2 * abs(list_sum([
           (e[1].x - o.x) * (e[2].y - o.y) - (e[2].x - o.x) * (e[1].y - o.y) FOR e IN list_zip(ring[:-2], ring[2:])
       ])) AS way_area
FROM projected
