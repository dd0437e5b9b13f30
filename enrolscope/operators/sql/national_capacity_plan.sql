, published AS (
    SELECT 'Tamil Nadu' AS raw_state, "District" AS raw_district, "Count" AS amount FROM centre_zones
    UNION ALL SELECT "State", "District", "Count" FROM state_centre_zones
),
all_zones AS (
    SELECT s.state, d.district_clean,
           coalesce(CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(amount AS DOUBLE) END, 0.0)
               AS centre_count
    FROM published p
    JOIN (SELECT * FROM state_names UNION SELECT 'Tamil Nadu', 'Tamil Nadu') s ON s.raw_state = p.raw_state
    LEFT JOIN district_keys d ON d.raw_district = p.raw_district
    WHERE s.state IS NOT NULL
),
loads AS (
    SELECT r.state, r.district_clean, coalesce(z.centre_count, 0.0) AS centre_count, total_enrolments + total_updates AS total_demand,
           coalesce((total_enrolments + total_updates) / nullif(z.centre_count, 0), 0) AS load
    FROM district_ratios r LEFT JOIN all_zones z ON z.state = r.state AND z.district_clean = r.district_clean
    WHERE r.state IN (SELECT state FROM all_zones)
),
limits AS (
    SELECT *, avg(load) OVER (PARTITION BY state) + stddev_samp(load) OVER (PARTITION BY state) AS threshold FROM loads
)
SELECT state, district_clean, centre_count, total_demand, load AS service_load_per_centre, threshold,
       coalesce(load > threshold, false) AS above_threshold,
       CASE WHEN threshold <> 0 THEN CAST(greatest(ceil(total_demand / threshold - centre_count),
                                                  CASE WHEN centre_count > 0 THEN 0 ELSE 1 END) AS BIGINT) END AS missing_centres
FROM limits
