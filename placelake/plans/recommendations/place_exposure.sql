SELECT archetype, kategori, nama_tempat, lat, lon, count(*) AS n_runs,
       count(*) FILTER (rank_urutan = 1) AS n_first, count(*) FILTER (gets_wet) AS n_rain_warnings,
       avg(rank_urutan) AS mean_rank, min(ts) AS first_ts, max(ts) AS last_ts
FROM recommendation_backfill JOIN run_contexts USING (context_id) JOIN advice_texts USING (pesan_strategi)
GROUP BY ALL
