SELECT CAST(row_number() OVER (ORDER BY a.share_0_5, a.state, a.district_clean) AS INTEGER) AS rank,
       a.state, a.district_clean, n.district_label, a.total_enrolments, a.share_0_5, a.share_5_17, a.share_18_greater
FROM age_shares a JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean)
WHERE a.total_enrolments >= 100 ORDER BY rank LIMIT 12
