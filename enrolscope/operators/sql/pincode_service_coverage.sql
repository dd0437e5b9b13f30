, places AS (
    SELECT TRY_CAST(regexp_extract(code_text, '^[+-]?[0-9]+') AS BIGINT) AS pincode, body, village
    FROM (SELECT pincode AS code_text, localBodyCode AS body, NULL AS village FROM urban_local_bodies
          UNION ALL SELECT pincode, NULL, villageCode FROM rural_villages)
    WHERE regexp_full_match(code_text, '[+-]?[0-9]+(\.[0-9]*)?')
),
covered AS (
    SELECT pincode, count(DISTINCT body) AS local_bodies, count(DISTINCT village) AS villages FROM places GROUP BY pincode
),
served AS (
    SELECT pincode, count(*) AS lines, sum(m1) AS young, sum(coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0)) AS total,
           max(date) AS last_date
    FROM prepared WHERE fact = 'enrolment' GROUP BY pincode
)
SELECT a.pincode, a.area_type, local_bodies, villages, coalesce(lines, 0) AS lines, CAST(coalesce(young, 0) AS BIGINT) AS age_0_5,
       CAST(coalesce(total, 0) AS BIGINT) AS total_enrolments, last_date,
       CAST((SELECT max(last_date) FROM served) - last_date AS INTEGER) AS silent_days
FROM area_map a JOIN covered c ON c.pincode = a.pincode LEFT JOIN served s ON s.pincode = a.pincode
