-- The local time, holiday and rule in force of every instant at which a run or a request took place.
WITH instants AS (
    SELECT ts FROM run_contexts UNION SELECT ts FROM pick_requests UNION SELECT TIMESTAMP '2024-01-08 10:00:00'
), clocks AS (
    SELECT ts, (ts + INTERVAL 8 HOUR)::DATE AS local_date, hour(ts + INTERVAL 8 HOUR)::INTEGER AS local_hour,
           ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(local_date)] AS day_name
    FROM instants
), dated AS (
    SELECT clocks.*, holiday_name, CASE WHEN holiday_name IS NULL THEN day_name ELSE 'Minggu' END AS day_category
    FROM clocks
    LEFT JOIN (SELECT date, min(name) AS holiday_name FROM holidays GROUP BY ALL) h ON h.date = local_date::VARCHAR
)
SELECT dated.*, rule_id FROM dated JOIN slot_rules USING (day_category, local_hour)
