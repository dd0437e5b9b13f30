SELECT n.raw_district, n.district_clean, n.district_label FROM district_names n
JOIN (SELECT DISTINCT district FROM raw_lines) r ON r.district IS NOT DISTINCT FROM n.raw_district
