SELECT CAST(row_number() OVER (ORDER BY w.child_enrolment_share, w.state, w.district_clean) AS INTEGER) AS rank,
       w.state, w.district_clean, n.district_label, w.total_enrolments, w.child_enrolment_share, w.hidden_exclusion_flag
FROM watchlist w JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean)
WHERE w.total_enrolments >= 100 AND w.area_type = 'Urban' AND w.hidden_exclusion_flag = 'Watchlist'
ORDER BY rank LIMIT 12
