WITH items AS (
    SELECT file_id, generate_subscripts(elements, 1) AS element_no, unnest(elements) AS item
    FROM (SELECT file_id, json_extract(document, '$.elements[*]') AS elements FROM chosen_snapshots WHERE source = 'places')
), typed AS (
    SELECT file_id, element_no,
           [nullif(tag, '') FOR tag IN json_extract_string(item, ['$.tags.name', '$.tags.amenity', '$.tags.leisure',
                                                                  '$.tags.shop', '$.tags.tourism', '$.tags.building'])] AS tags,
           [CASE WHEN json_type(axis) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN nullif(axis::DOUBLE, 0) END
            FOR axis IN json_extract(item, ['$.lat', '$.center.lat', '$.lon', '$.center.lon'])] AS axes
    FROM items
)
SELECT file_id, element_no, tags[1] AS nama_tempat,
       coalesce(tags[2], tags[3], tags[4], tags[5], tags[6], 'other') AS kategori,
       coalesce(axes[1], axes[2]) AS lat, coalesce(axes[3], axes[4]) AS lon
FROM typed
WHERE nama_tempat IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
