-- Counts per web Mercator tile.
WITH zoomed AS (
    SELECT *, unnest(range(13))::INTEGER AS zoom FROM encounter_log WHERE abs(lat) <= 85 AND abs(lon) <= 180
)
SELECT zoom, least(floor((lon + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INTEGER AS tile_x,
    floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom)::INTEGER AS tile_y,
    count(*) AS num_points, count(DISTINCT (icao, icao2)) AS pairs, min(distance) AS min_distance
FROM zoomed
GROUP BY ALL
