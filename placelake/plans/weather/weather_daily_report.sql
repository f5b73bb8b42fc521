SELECT w.area_id, (w.ts + INTERVAL 8 HOUR)::DATE AS local_date,
       count(*) AS n_runs,
       count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed_calls,
       count(*) FILTER (status = 200 AND is_default) AS n_bad_bodies,
       count(*) FILTER (NOT is_default) AS n_usable,
       count(*) FILTER (NOT is_default AND contains(w.main, 'Rain')) AS n_rain,
       min(w.temp) FILTER (NOT is_default) AS min_temp,
       max(w.temp) FILTER (NOT is_default) AS max_temp,
       avg(w.temp) FILTER (NOT is_default) AS mean_temp
FROM context_weather w JOIN run_contexts USING (context_id)
GROUP BY ALL
