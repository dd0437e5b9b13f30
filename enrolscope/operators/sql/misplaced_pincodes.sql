, listed_places AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(d.pincode, '[+-]?[0-9]+(\.[0-9]*)?')
                         THEN TRY_CAST(regexp_extract(d.pincode, '^[+-]?[0-9]+') AS BIGINT) END AS pincode, s.state, d.districtCode AS code
    FROM (SELECT pincode, stateNameEnglish, districtCode FROM urban_local_bodies
          UNION SELECT pincode, stateNameEnglish, districtCode FROM rural_villages) d
    JOIN state_names s ON s.raw_state = d.stateNameEnglish WHERE s.state IS NOT NULL
),
least_place AS (SELECT pincode, min((state, code)) AS place FROM listed_places WHERE pincode IS NOT NULL GROUP BY pincode)
SELECT p.fact, p.state, c.district_code, p.pincode, count(*) AS lines,
       CAST(sum(coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0)) AS BIGINT) AS total,
       any_value(l.place[1]) AS pincode_state, any_value(l.place[2]) AS pincode_district_code
FROM prepared p
JOIN crosswalk c ON c.state = p.state AND c.district_clean = p.district_clean AND c.district_code IS NOT NULL
JOIN least_place l ON l.pincode = p.pincode
WHERE NOT EXISTS (FROM listed_places x WHERE x.pincode = p.pincode AND x.state = p.state AND x.code = c.district_code)
GROUP BY p.fact, p.state, c.district_code, p.pincode
