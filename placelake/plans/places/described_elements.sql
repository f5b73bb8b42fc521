-- Every map element with its place columns and whether it is a place.
SELECT element_id, element_type, version, area_id, fetched_at, tags,
       nullif(tags['name'], '') AS nama_tempat,
       coalesce(nullif(tags['amenity'], ''), nullif(tags['leisure'], ''), nullif(tags['shop'], ''),
                nullif(tags['tourism'], ''), nullif(tags['building'], ''), 'other') AS kategori,
       coalesce(own_lat, center_lat) AS lat,
       coalesce(own_lon, center_lon) AS lon,
       own_lat IS NULL OR own_lon IS NULL AS from_center,
       nama_tempat IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AS is_valid
FROM (
    SELECT * EXCLUDE (lat, lon),
           CASE WHEN isfinite(lat) AND lat <> 0 THEN lat END AS own_lat,
           CASE WHEN isfinite(lon) AND lon <> 0 THEN lon END AS own_lon,
           CASE WHEN isfinite(center.lat) AND center.lat <> 0 THEN center.lat END AS center_lat,
           CASE WHEN isfinite(center.lon) AND center.lon <> 0 THEN center.lon END AS center_lon
    FROM map_elements
)
