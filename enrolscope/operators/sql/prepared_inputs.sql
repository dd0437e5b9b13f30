-- Prepared facts, directories and the district-month rollup, computed in DuckDB from the
-- raw tables registered under their names.  $WS is a class of Unicode white space.
WITH
state_alias(raw, canon) AS (VALUES $STATE_ALIASES),
canonical(name) AS (VALUES $CANONICAL_STATES),
geo_alias(canon, geo) AS (VALUES $STATE_GEO_NAMES),
all_states AS (
    SELECT state AS raw_state FROM enrolment_counts
    UNION SELECT state FROM demographic_update_counts
    UNION SELECT state FROM biometric_update_counts
    UNION SELECT "State" FROM state_centre_zones
    UNION SELECT "State" FROM district_population
    UNION SELECT stateNameEnglish FROM urban_local_bodies
    UNION SELECT stateNameEnglish FROM rural_villages
),
state_titled AS (
    SELECT raw_state,
           array_to_string(list_transform(string_split(coalesce(a.canon, s.c), ' '),
                                          lambda w: upper(w[1]) || lower(w[2:])), ' ') AS t
    FROM (SELECT raw_state, trim(regexp_replace(raw_state, '$WS+', ' ', 'g')) AS c FROM all_states) s
    LEFT JOIN state_alias a ON a.raw = s.c
),
state_names AS (
    SELECT raw_state, CASE WHEN t IN (SELECT name FROM canonical) THEN t END AS state FROM state_titled
),
all_districts AS (
    SELECT district AS raw_district FROM enrolment_counts
    UNION SELECT district FROM demographic_update_counts
    UNION SELECT district FROM biometric_update_counts
    UNION SELECT "District" FROM centre_zones
    UNION SELECT "District" FROM state_centre_zones
    UNION SELECT "District" FROM district_population
),
district_keys AS (
    SELECT raw_district,
           nullif(regexp_replace(regexp_replace(replace(replace(
               regexp_replace(lower(raw_district), '^$WS+|$WS+$', '', 'g'),
               '&', 'and'), '*', ''), '$WS*-$WS*', '-', 'g'), '$WS+', ' ', 'g'), '') AS district_clean
    FROM all_districts
),
district_names AS (
    SELECT raw_district, district_clean,
           coalesce(array_to_string(list_transform(string_split(
               trim(regexp_replace(replace(district_clean, '*', ''), '$WS+', ' ', 'g')), ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS district_label
    FROM district_keys
),
directory_codes AS (
    SELECT pincode AS code_text, 0 AS priority FROM urban_local_bodies
    UNION ALL SELECT pincode, 1 FROM rural_villages
),
area_map AS (
    SELECT pincode, CASE WHEN min(priority) = 0 THEN 'Urban' ELSE 'Rural' END AS area_type
    FROM (SELECT CASE WHEN regexp_full_match(code_text, '[+-]?[0-9]+(\.[0-9]*)?')
                      THEN TRY_CAST(regexp_extract(code_text, '^[+-]?[0-9]+') AS BIGINT) END AS pincode,
                 priority FROM directory_codes)
    WHERE pincode IS NOT NULL GROUP BY pincode
),
raw_lines AS (
    SELECT 'enrolment' AS fact, date, state, district, pincode, age_0_5 AS m1, age_5_17 AS m2,
           age_18_greater AS m3, source_file, received_at FROM enrolment_counts
    UNION ALL SELECT 'demographic', date, state, district, pincode, NULL, demo_age_5_17, demo_age_17_,
           source_file, received_at FROM demographic_update_counts
    UNION ALL SELECT 'biometric', date, state, district, pincode, NULL, bio_age_5_17, bio_age_17_,
           source_file, received_at FROM biometric_update_counts
),
cleaned AS (
    SELECT r.fact, r.date AS raw_date, r.state AS raw_state, r.district, r.pincode AS raw_pincode,
           CASE WHEN regexp_full_match(r.date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(r.date, '%d-%m-%Y') AS DATE) END AS date,
           s.state, d.district_clean,
           CASE WHEN regexp_full_match(r.pincode, '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(r.pincode, '^[+-]?[0-9]+') AS BIGINT) END AS pincode,
           r.m1, r.m2, r.m3, r.source_file, CAST(r.received_at AS TIMESTAMP) AS received_at
    FROM raw_lines r
    LEFT JOIN state_names s ON r.state IS NOT DISTINCT FROM s.raw_state
    LEFT JOIN district_names d ON r.district IS NOT DISTINCT FROM d.raw_district
),
prepared AS (
    SELECT c.*, strftime(c.date, '%Y-%m') AS month, coalesce(a.area_type, 'Unknown') AS area_type
    FROM cleaned c LEFT JOIN area_map a ON a.pincode = c.pincode
    WHERE c.state IS NOT NULL AND c.district_clean IS NOT NULL
),
prepared_enrolment AS (
    SELECT date, state, district, pincode, m1 AS age_0_5, m2 AS age_5_17, m3 AS age_18_greater, month,
           district_clean, area_type, source_file, received_at FROM prepared WHERE fact = 'enrolment'
),
prepared_demographic AS (
    SELECT date, state, district, pincode, m2 AS demo_age_5_17, m3 AS demo_age_17_, month,
           district_clean, area_type, source_file, received_at FROM prepared WHERE fact = 'demographic'
),
prepared_biometric AS (
    SELECT date, state, district, pincode, m2 AS bio_age_5_17, m3 AS bio_age_17_, month,
           district_clean, area_type, source_file, received_at FROM prepared WHERE fact = 'biometric'
),
rollup AS (
    SELECT fact, month, state, district_clean, area_type, CAST(count(*) AS BIGINT) AS lines,
           min(date) AS first_date, max(date) AS last_date,
           CASE WHEN fact = 'enrolment' THEN CAST(coalesce(sum(m1), 0) AS BIGINT) END AS band_0_5,
           CAST(coalesce(sum(m2), 0) AS BIGINT) AS band_5_17,
           CAST(coalesce(sum(m3), 0) AS BIGINT) AS band_adult
    FROM prepared GROUP BY fact, month, state, district_clean, area_type
),
metrics AS (
    SELECT state, district_clean,
           CAST(coalesce(sum(CASE WHEN fact = 'enrolment' THEN m1 END), 0) AS BIGINT) AS age_0_5,
           CAST(coalesce(sum(CASE WHEN fact = 'enrolment' THEN m2 END), 0) AS BIGINT) AS age_5_17,
           CAST(coalesce(sum(CASE WHEN fact = 'enrolment' THEN m3 END), 0) AS BIGINT) AS age_18_greater,
           CAST(coalesce(sum(CASE WHEN fact = 'demographic' THEN m2 END), 0) AS BIGINT) AS demo_age_5_17,
           CAST(coalesce(sum(CASE WHEN fact = 'demographic' THEN m3 END), 0) AS BIGINT) AS demo_age_17_,
           CAST(coalesce(sum(CASE WHEN fact = 'biometric' THEN m2 END), 0) AS BIGINT) AS bio_age_5_17,
           CAST(coalesce(sum(CASE WHEN fact = 'biometric' THEN m3 END), 0) AS BIGINT) AS bio_age_17_
    FROM prepared GROUP BY state, district_clean
),
service_metrics AS (
    SELECT state, district_clean, age_0_5, age_5_17, age_18_greater,
           age_0_5 + age_5_17 + age_18_greater AS total_enrolments, demo_age_5_17, demo_age_17_,
           demo_age_5_17 + demo_age_17_ AS total_demographic_updates, bio_age_5_17, bio_age_17_,
           bio_age_5_17 + bio_age_17_ AS total_biometric_updates
    FROM metrics
),
ratios AS (
    SELECT state, district_clean, age_0_5, age_5_17, age_18_greater, total_enrolments,
           total_demographic_updates, total_biometric_updates,
           total_demographic_updates + total_biometric_updates AS total_updates,
           CASE WHEN total_enrolments = 0 THEN 0.0 ELSE total_demographic_updates / total_enrolments END
               AS demographic_update_ratio,
           CASE WHEN total_enrolments = 0 THEN 0.0 ELSE total_biometric_updates / total_enrolments END
               AS biometric_update_ratio,
           CASE WHEN total_enrolments = 0 THEN 0.0
                ELSE (total_demographic_updates + total_biometric_updates) / total_enrolments END
               AS total_update_ratio
    FROM service_metrics
),
district_ratios AS (
    SELECT *, CASE WHEN biometric_update_ratio > demographic_update_ratio THEN 'Biometric-led'
                   ELSE 'Demographic-led' END AS update_mix
    FROM ratios
),
hotspot_threshold AS (
    SELECT avg(total_update_ratio) + stddev_samp(total_update_ratio) AS threshold
    FROM district_ratios WHERE total_enrolments >= 100
),
age_shares AS (
    SELECT state, district_clean, age_0_5, age_5_17, age_18_greater, total_enrolments,
           CASE WHEN total_enrolments = 0 THEN 0.0 ELSE age_0_5 / total_enrolments END AS share_0_5,
           CASE WHEN total_enrolments = 0 THEN 0.0 ELSE age_5_17 / total_enrolments END AS share_5_17,
           CASE WHEN total_enrolments = 0 THEN 0.0 ELSE age_18_greater / total_enrolments END AS share_18_greater
    FROM (SELECT state, district_clean,
                 CAST(coalesce(sum(age_0_5), 0) AS BIGINT) AS age_0_5,
                 CAST(coalesce(sum(age_5_17), 0) AS BIGINT) AS age_5_17,
                 CAST(coalesce(sum(age_18_greater), 0) AS BIGINT) AS age_18_greater,
                 CAST(coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0) + coalesce(sum(age_18_greater), 0)
                      AS BIGINT) AS total_enrolments
          FROM prepared_enrolment GROUP BY state, district_clean)
),
area_shares AS (
    SELECT state, district_clean, area_type, age_0_5, age_5_17, age_18_greater, total_enrolments,
           CASE WHEN total_enrolments = 0 THEN 0.0 ELSE age_0_5 / total_enrolments END AS child_enrolment_share
    FROM (SELECT state, district_clean, area_type,
                 CAST(coalesce(sum(age_0_5), 0) AS BIGINT) AS age_0_5,
                 CAST(coalesce(sum(age_5_17), 0) AS BIGINT) AS age_5_17,
                 CAST(coalesce(sum(age_18_greater), 0) AS BIGINT) AS age_18_greater,
                 CAST(coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0) + coalesce(sum(age_18_greater), 0)
                      AS BIGINT) AS total_enrolments
          FROM prepared_enrolment WHERE area_type IN ('Urban', 'Rural') GROUP BY state, district_clean, area_type)
),
watchlist AS (
    SELECT a.*, CASE WHEN a.area_type = 'Urban' AND a.total_enrolments >= c.m AND a.child_enrolment_share < c.p
                     THEN 'Watchlist' ELSE 'Normal' END AS hidden_exclusion_flag
    FROM area_shares a,
         (SELECT quantile_cont(total_enrolments, 0.5) AS m, quantile_cont(child_enrolment_share, 0.2) AS p
          FROM area_shares) c
),
monthly AS (
    SELECT month, CAST(coalesce(sum(CASE WHEN fact = 'enrolment' THEN coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0) END), 0) AS BIGINT) AS e,
           CAST(coalesce(sum(CASE WHEN fact = 'biometric' THEN coalesce(m2, 0) + coalesce(m3, 0) END), 0) AS BIGINT) AS b
    FROM prepared WHERE fact IN ('enrolment', 'biometric') AND month IS NOT NULL GROUP BY month
),
balance AS (
    SELECT month, e AS total_enrolments, b AS total_biometric_updates,
           CASE WHEN e + b = 0 THEN NULL ELSE (e - b) / (e + b) END AS service_balance,
           CASE WHEN e + b = 0 THEN NULL ELSE b / (e + b) END AS update_share
    FROM monthly
),
zones AS (
    SELECT nullif(regexp_replace(regexp_replace(replace(replace(
               regexp_replace(lower("District"), '^$WS+|$WS+$', '', 'g'),
               '&', 'and'), '*', ''), '$WS*-$WS*', '-', 'g'), '$WS+', ' ', 'g'), '') AS district_clean,
           coalesce(CASE WHEN regexp_full_match("Count", '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST("Count" AS DOUBLE) END,
                    0.0) AS centre_count
    FROM centre_zones
),
centre_load AS (
    SELECT r.state, r.district_clean, r.total_enrolments, r.total_demographic_updates, r.total_biometric_updates,
           coalesce(z.centre_count, 0.0) AS centre_count,
           r.total_enrolments + r.total_demographic_updates + r.total_biometric_updates AS total_demand,
           CASE WHEN coalesce(z.centre_count, 0.0) = 0 THEN 0.0
                ELSE (r.total_enrolments + r.total_demographic_updates + r.total_biometric_updates) / z.centre_count
           END AS service_load_per_centre
    FROM district_ratios r LEFT JOIN zones z ON z.district_clean = r.district_clean
    WHERE r.state = 'Tamil Nadu'
),
panel AS (
    SELECT e.month, e.state, e.district_clean, e.age_0_5, e.age_5_17, e.age_18_greater,
           CAST(coalesce(b.bio_age_5_17, 0) AS BIGINT) AS bio_age_5_17,
           CAST(coalesce(b.bio_age_17_, 0) AS BIGINT) AS bio_age_17_
    FROM (SELECT month, state, district_clean, CAST(coalesce(sum(age_0_5), 0) AS BIGINT) AS age_0_5,
                 CAST(coalesce(sum(age_5_17), 0) AS BIGINT) AS age_5_17,
                 CAST(coalesce(sum(age_18_greater), 0) AS BIGINT) AS age_18_greater
          FROM prepared_enrolment WHERE month IS NOT NULL GROUP BY month, state, district_clean) e
    LEFT JOIN (SELECT month, state, district_clean, coalesce(sum(bio_age_5_17), 0) AS bio_age_5_17,
                      coalesce(sum(bio_age_17_), 0) AS bio_age_17_
               FROM prepared_biometric WHERE month IS NOT NULL GROUP BY month, state, district_clean) b
      ON e.month = b.month AND e.state = b.state AND e.district_clean = b.district_clean
),
lagged AS (
    SELECT *,
        lag(age_0_5, 1) OVER w AS age_0_5_lag_1, lag(age_5_17, 1) OVER w AS age_5_17_lag_1,
        lag(age_18_greater, 1) OVER w AS age_18_greater_lag_1, lag(bio_age_5_17, 1) OVER w AS bio_age_5_17_lag_1,
        lag(bio_age_17_, 1) OVER w AS bio_age_17__lag_1,
        lag(age_0_5, 3) OVER w AS age_0_5_lag_3, lag(age_5_17, 3) OVER w AS age_5_17_lag_3,
        lag(age_18_greater, 3) OVER w AS age_18_greater_lag_3, lag(bio_age_5_17, 3) OVER w AS bio_age_5_17_lag_3,
        lag(bio_age_17_, 3) OVER w AS bio_age_17__lag_3,
        lag(age_0_5, 6) OVER w AS age_0_5_lag_6, lag(age_5_17, 6) OVER w AS age_5_17_lag_6,
        lag(age_18_greater, 6) OVER w AS age_18_greater_lag_6, lag(bio_age_5_17, 6) OVER w AS bio_age_5_17_lag_6,
        lag(bio_age_17_, 6) OVER w AS bio_age_17__lag_6
    FROM panel WINDOW w AS (PARTITION BY state, district_clean ORDER BY month)
),
feature_rows AS (
    SELECT * FROM lagged WHERE bio_age_17__lag_6 IS NOT NULL
)
, official AS (
    SELECT DISTINCT s.state, d.districtCode AS district_code, d.districtNameEnglish AS district_name
    FROM (SELECT stateNameEnglish, districtCode, districtNameEnglish FROM urban_local_bodies
          UNION SELECT stateNameEnglish, districtCode, districtNameEnglish FROM rural_villages) d
    JOIN state_names s ON s.raw_state = d.stateNameEnglish WHERE s.state IS NOT NULL
),
official_districts AS (
    SELECT state, district_code, min(district_name) AS district_name FROM official GROUP BY state, district_code
),
published_centres AS (
    SELECT coalesce(s.state, 'Tamil Nadu') AS state, d.district_clean,
           coalesce(CASE WHEN regexp_full_match(p.amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(p.amount AS DOUBLE) END, 0.0)
               AS centre_count
    FROM (SELECT true AS own, NULL AS raw_state, "District" AS raw_district, "Count" AS amount FROM centre_zones
          UNION ALL SELECT false, "State", "District", "Count" FROM state_centre_zones) p
    LEFT JOIN state_names s ON s.raw_state = p.raw_state
    JOIN district_keys d ON d.raw_district = p.raw_district
    WHERE (p.own OR s.state IS NOT NULL) AND d.district_clean IS NOT NULL
),
resident_lines AS (
    SELECT s.state, d.district_clean,
           coalesce(population_0_5, 0) + coalesce(population_5_17, 0) + coalesce(population_18_greater, 0) AS residents
    FROM (SELECT DISTINCT * FROM district_population) p
    JOIN state_names s ON s.raw_state = p."State" JOIN district_keys d ON d.raw_district = p."District"
    WHERE s.state IS NOT NULL AND d.district_clean IS NOT NULL
),
place_names AS (
    SELECT state, district_clean, bool_or(u = 1) AS in_facts, bool_or(u = 2) AS in_centre_lists, bool_or(u = 3) AS in_population
    FROM (SELECT state, district_clean, 1 AS u FROM prepared UNION SELECT state, district_clean, 2 FROM published_centres
          UNION SELECT state, district_clean, 3 FROM resident_lines)
    GROUP BY state, district_clean
),
folded_names AS (
    SELECT *, replace(replace(regexp_replace(regexp_replace(strip_accents(replace(lower(split_part(name, ',', 1)), '&', 'and')),
                  '[^\p{L}\p{Nd}]', '', 'g'), 'a+', 'a', 'g'), 'ee', 'i'), 'oo', 'u') AS fold
    FROM (SELECT state, district_code, district_name AS name FROM official
          UNION ALL SELECT state, NULL, district_clean FROM place_names)
),
name_distances AS (
    SELECT p.state, p.name AS district_clean, o.district_code, min(levenshtein(p.fold, o.fold)) AS distance
    FROM folded_names p JOIN folded_names o ON o.state = p.state AND o.district_code IS NOT NULL AND o.fold <> ''
    WHERE p.district_code IS NULL AND p.fold <> '' GROUP BY ALL HAVING distance <= 1
),
closest AS (
    SELECT state, district_clean, min(distance) AS distance, arg_min(district_code, distance) AS district_code
    FROM name_distances n
    WHERE distance = (SELECT min(distance) FROM name_distances m WHERE m.state = n.state AND m.district_clean = n.district_clean)
    GROUP BY state, district_clean HAVING count(*) = 1
),
crosswalk AS (
    SELECT p.*, CASE c.distance WHEN 0 THEN 'equal' WHEN 1 THEN 'near' ELSE 'none' END AS match, c.district_code, o.district_name
    FROM place_names p LEFT JOIN closest c ON c.state = p.state AND c.district_clean = p.district_clean
    LEFT JOIN official_districts o ON o.state = c.state AND o.district_code = c.district_code
),
scorecard AS (
    SELECT o.state, o.district_code, o.district_name, r.population, coalesce(m.age_0_5, 0) AS age_0_5,
           coalesce(m.e, 0) AS total_enrolments, coalesce(m.d, 0) AS total_demographic_updates,
           coalesce(m.b, 0) AS total_biometric_updates, coalesce(z.centre_count, 0) AS centre_count
    FROM official_districts o
    LEFT JOIN (SELECT c.state, c.district_code, CAST(sum(age_0_5) AS BIGINT) AS age_0_5, CAST(sum(total_enrolments) AS BIGINT) AS e,
                      CAST(sum(total_demographic_updates) AS BIGINT) AS d, CAST(sum(total_biometric_updates) AS BIGINT) AS b
               FROM service_metrics s JOIN crosswalk c ON c.state = s.state AND c.district_clean = s.district_clean
               GROUP BY c.state, c.district_code) m ON m.state = o.state AND m.district_code = o.district_code
    LEFT JOIN (SELECT c.state, c.district_code, CAST(sum(residents) AS BIGINT) AS population
               FROM resident_lines s JOIN crosswalk c ON c.state = s.state AND c.district_clean = s.district_clean
               GROUP BY c.state, c.district_code) r ON r.state = o.state AND r.district_code = o.district_code
    LEFT JOIN (SELECT c.state, c.district_code, max(centre_count) AS centre_count
               FROM published_centres s JOIN crosswalk c ON c.state = s.state AND c.district_clean = s.district_clean
               GROUP BY c.state, c.district_code) z ON z.state = o.state AND z.district_code = o.district_code
)
