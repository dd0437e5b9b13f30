, listed AS (
    SELECT DISTINCT s.state, districtCode AS district_code, districtNameEnglish AS district_name
    FROM (SELECT stateNameEnglish, districtCode, districtNameEnglish FROM urban_local_bodies
          UNION SELECT stateNameEnglish, districtCode, districtNameEnglish FROM rural_villages) d
    JOIN state_names s ON s.raw_state = d.stateNameEnglish WHERE s.state IS NOT NULL
),
spelt AS (
    SELECT state, district_code, district_name AS name, 'official' AS kind, 0 AS e, 0 AS d, 0 AS b FROM listed
    UNION ALL SELECT state, NULL, district_clean, 'spelling', total_enrolments, total_demographic_updates,
                     total_biometric_updates FROM service_metrics
),
folded AS (
    SELECT *, replace(replace(regexp_replace(regexp_replace(strip_accents(replace(lower(split_part(name, ',', 1)), '&', 'and')),
                  '[^\p{L}\p{Nd}]', '', 'g'), 'a+', 'a', 'g'), 'ee', 'i'), 'oo', 'u') AS fold
    FROM spelt
),
single AS (
    SELECT state, fold, min(district_code) AS district_code FROM folded
    WHERE kind = 'official' AND fold <> '' GROUP BY state, fold HAVING count(DISTINCT district_code) = 1
),
placed AS (
    SELECT f.state, s.district_code, e, d, b FROM folded f
    LEFT JOIN single s ON s.state = f.state AND s.fold = f.fold WHERE kind = 'spelling'
),
names AS (SELECT state, district_code, min(district_name) AS district_name FROM listed GROUP BY state, district_code)
SELECT coalesce(n.state, p.state) AS state, coalesce(n.district_code, p.district_code) AS district_code, district_name,
       count(p.state) AS spellings, CAST(coalesce(sum(e), 0) AS BIGINT) AS total_enrolments,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS total_demographic_updates, CAST(coalesce(sum(b), 0) AS BIGINT) AS total_biometric_updates
FROM names n FULL JOIN placed p ON p.state = n.state AND p.district_code = n.district_code
GROUP BY ALL
