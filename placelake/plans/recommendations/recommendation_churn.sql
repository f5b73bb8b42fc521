WITH steps AS (
    SELECT context_id, lag(context_id) OVER (PARTITION BY area_id ORDER BY ts, context_id) AS previous_context_id, area_id
    FROM run_contexts
    QUALIFY previous_context_id IS NOT NULL
), earlier AS (
    SELECT b.* REPLACE (s.context_id AS context_id) FROM steps s JOIN recommendation_backfill b ON b.context_id = previous_context_id
), entries AS (
    SELECT context_id, e.rank_urutan AS old_rank, l.rank_urutan AS new_rank, e.pesan_strategi <> l.pesan_strategi AS readvised
    FROM earlier e FULL JOIN recommendation_backfill l USING (context_id, archetype, kategori, nama_tempat, lat, lon)
)
SELECT context_id, previous_context_id, area_id,
       (count(new_rank) FILTER (old_rank IS NULL))::INTEGER AS n_added,
       (count(old_rank) FILTER (new_rank IS NULL))::INTEGER AS n_removed,
       count(old_rank + new_rank)::INTEGER AS n_kept,
       (count(*) FILTER (old_rank <> new_rank))::INTEGER AS n_reranked,
       (count(*) FILTER (readvised))::INTEGER AS n_advice_changed
FROM steps LEFT JOIN entries USING (context_id)
GROUP BY ALL
