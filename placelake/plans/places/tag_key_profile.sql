WITH tagged AS (
    SELECT unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value,
           is_valid AND kategori = 'other' AS is_other
    FROM described_elements
), counted AS (
    SELECT tag_key, tag_value, count(*) AS n, count(*) FILTER (is_other) AS n_other
    FROM tagged
    WHERE tag_value <> ''
    GROUP BY ALL
)
SELECT tag_key, sum(n)::BIGINT AS n_rows, sum(n_other)::BIGINT AS n_other_rows, count(*) AS n_values,
       first(tag_value ORDER BY n DESC, tag_value) AS top_value, max(n) AS top_value_rows
FROM counted
GROUP BY ALL
