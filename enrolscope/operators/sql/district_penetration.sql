, residents AS (
    SELECT s.state, d.district_clean, CAST(coalesce(sum(population_0_5), 0) AS BIGINT) AS population_0_5,
           CAST(coalesce(sum(population_5_17), 0) AS BIGINT) AS population_5_17,
           CAST(coalesce(sum(population_18_greater), 0) AS BIGINT) AS population_18_greater
    FROM (SELECT DISTINCT * FROM district_population) p
    JOIN state_names s ON s.raw_state = p."State" JOIN district_keys d ON d.raw_district = p."District"
    WHERE s.state IS NOT NULL AND d.district_clean IS NOT NULL GROUP BY s.state, d.district_clean
),
merged AS (
    SELECT coalesce(r.state, a.state) AS state, coalesce(r.district_clean, a.district_clean) AS district_clean,
           population_0_5, population_5_17, population_18_greater,
           population_0_5 + population_5_17 + population_18_greater AS population,
           coalesce(age_0_5, 0) AS age_0_5, coalesce(age_5_17, 0) AS age_5_17, coalesce(age_18_greater, 0) AS age_18_greater,
           coalesce(total_enrolments, 0) AS total_enrolments
    FROM residents r FULL JOIN age_shares a ON a.state = r.state AND a.district_clean = r.district_clean
)
SELECT *, 100 * age_0_5 / nullif(population_0_5, 0) AS penetration_0_5, 100 * age_5_17 / nullif(population_5_17, 0) AS penetration_5_17,
       100 * age_18_greater / nullif(population_18_greater, 0) AS penetration_18_greater,
       100 * total_enrolments / nullif(population, 0) AS penetration
FROM merged
