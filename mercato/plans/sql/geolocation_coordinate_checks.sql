p AS (
    SELECT geolocation_lat AS lat_t, geolocation_lng AS lng_t,
           CASE WHEN regexp_full_match(geolocation_lat, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(geolocation_lng, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS lng
    FROM geolocation
),
s AS (SELECT avg(lat) AS m, stddev_samp(lat) AS sd FROM p)
SELECT 'lat_unreadable' AS rule, count(*) FILTER (WHERE lat_t IS NOT NULL AND lat IS NULL) AS violations FROM p
UNION ALL SELECT 'lng_unreadable', count(*) FILTER (WHERE lng_t IS NOT NULL AND lng IS NULL) FROM p
UNION ALL SELECT 'lat_out_of_range', count(*) FILTER (WHERE abs(lat) > 90) FROM p
UNION ALL SELECT 'lng_out_of_range', count(*) FILTER (WHERE abs(lng) > 180) FROM p
UNION ALL SELECT 'lat_outlier', count(*) FILTER (WHERE abs(lat - s.m) > 3 * s.sd) FROM p, s
