SELECT state, district_clean, district AS raw_district, count(*) AS lines,
       count(*) OVER (PARTITION BY state, district_clean) AS spellings
FROM prepared GROUP BY state, district_clean, district
