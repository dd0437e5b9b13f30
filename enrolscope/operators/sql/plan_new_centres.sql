, taking AS (
    SELECT state, district_code, district_name, total_enrolments + total_demographic_updates + total_biometric_updates AS total_demand,
           centre_count FROM scorecard WHERE centre_count > 0
),
given AS (
    SELECT state, district_code FROM taking, range(500) r(k)
    ORDER BY total_demand / (centre_count + k) DESC, state, district_code, k LIMIT 500
),
counts AS (SELECT state, district_code, count(*) AS n FROM given GROUP BY ALL)
SELECT t.*, coalesce(n, 0) AS new_centres, total_demand / centre_count AS load_before,
       total_demand / (centre_count + coalesce(n, 0)) AS load_after
FROM taking t LEFT JOIN counts c ON c.state = t.state AND c.district_code = t.district_code
