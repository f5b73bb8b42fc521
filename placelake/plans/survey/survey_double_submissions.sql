WITH forms AS (SELECT response_id, list((cell, value) ORDER BY cell) AS cells FROM response_cells GROUP BY ALL)
SELECT area_id, archetype, count(*) AS jumlah,
       count(DISTINCT cells) FILTER (timestamp IS NOT NULL) + count(*) FILTER (timestamp IS NULL) AS jumlah_distinct,
       jumlah - jumlah_distinct AS n_repeats
FROM survey_answers JOIN forms USING (response_id)
GROUP BY area_id, archetype
