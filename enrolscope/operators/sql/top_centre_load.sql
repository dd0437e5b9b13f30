SELECT CAST(row_number() OVER (ORDER BY c.service_load_per_centre DESC, c.district_clean, c.centre_count) AS INTEGER) AS rank,
       c.district_clean, n.district_label, c.centre_count, c.total_demand, c.service_load_per_centre
FROM centre_load c JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean)
WHERE c.centre_count >= 0
ORDER BY rank LIMIT 12
