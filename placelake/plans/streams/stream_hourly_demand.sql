SELECT area_id, date_trunc('hour', ts) AS hour_start, wanted, count(*) AS n_requests,
       count(*) FILTER (received_at > ts + INTERVAL 30 MINUTE) AS n_late
FROM distinct_requests
GROUP BY ALL
