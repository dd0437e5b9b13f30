SELECT r.state, r.district_clean, n.district_label, r.total_enrolments, r.total_demographic_updates,
       r.total_biometric_updates, r.total_update_ratio, r.update_mix
FROM district_ratios r JOIN (SELECT DISTINCT district_clean, district_label FROM district_names) n USING (district_clean)
WHERE r.total_enrolments >= 100
