SELECT source, path, file_id, origin, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM chosen_snapshots
