SELECT DISTINCT rule_id, kategori
FROM (SELECT rule_id, unnest(string_split(replace(rekomendasi_prioritas, '"', ''), ',')) AS piece FROM time_rules)
JOIN label_dictionary ON label = lower(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
