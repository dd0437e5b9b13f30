SELECT t.threshold,
       CAST((SELECT count(*) FROM centre_load WHERE centre_count >= 0 AND service_load_per_centre > t.threshold) AS BIGINT)
           AS districts_above
FROM (SELECT avg(service_load_per_centre) + stddev_samp(service_load_per_centre) AS threshold FROM centre_load) t
