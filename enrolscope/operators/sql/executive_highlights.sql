SELECT * FROM (
    (SELECT 'lowest_early_share' AS highlight, a.state, a.district_clean, n.district_label, a.share_0_5 AS value
     FROM age_shares a JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean)
     ORDER BY a.share_0_5, a.state, a.district_clean LIMIT 1)
    UNION ALL
    (SELECT 'top_update_hotspot', r.state, r.district_clean, n.district_label, r.total_update_ratio
     FROM district_ratios r JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean),
          hotspot_threshold t
     WHERE r.total_enrolments >= 100 AND r.total_update_ratio > t.threshold
     ORDER BY r.total_update_ratio DESC, r.state, r.district_clean LIMIT 1)
    UNION ALL
    (SELECT 'highest_centre_load', c.state, c.district_clean, n.district_label, c.service_load_per_centre
     FROM centre_load c JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean)
     ORDER BY c.service_load_per_centre DESC, c.state, c.district_clean LIMIT 1)
)
