SELECT CAST(row_number() OVER (ORDER BY r.total_update_ratio DESC, r.state, r.district_clean) AS INTEGER) AS rank,
       r.state, r.district_clean, n.district_label, r.total_enrolments, r.total_updates, r.total_update_ratio,
       r.update_mix, t.threshold
FROM district_ratios r JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean),
     hotspot_threshold t
WHERE r.total_enrolments >= 100 AND r.total_update_ratio > t.threshold
ORDER BY rank LIMIT 15
