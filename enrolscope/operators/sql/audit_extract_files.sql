, arrivals AS (
    SELECT fact, source_file, min(received_at) AS received_at FROM cleaned GROUP BY fact, source_file
),
compared AS (
    SELECT c.* EXCLUDE (received_at), a.received_at,
           row_number() OVER (PARTITION BY c.fact, c.source_file, raw_date, raw_state, district, raw_pincode, m1, m2, m3) AS copy,
           min(a.received_at) OVER (PARTITION BY c.fact, raw_date, raw_state, district, raw_pincode, m1, m2, m3) AS first_seen
    FROM cleaned c JOIN arrivals a ON a.fact = c.fact AND a.source_file = c.source_file
)
SELECT fact, source_file, min(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE copy > 1) AS repeated_lines,
       count(*) FILTER (WHERE first_seen < received_at) AS redelivered_lines,
       count(*) FILTER (WHERE state IS NULL OR district_clean IS NULL) AS dropped_lines,
       count(*) FILTER (WHERE date IS NULL) AS undated_lines,
       count(*) FILTER (WHERE pincode IS NULL) AS bad_pincodes,
       CAST(fact = 'enrolment' AND count(m1) = 0 AS BIGINT) + CAST(count(m2) = 0 AS BIGINT)
           + CAST(count(m3) = 0 AS BIGINT) AS empty_measures
FROM compared GROUP BY fact, source_file
