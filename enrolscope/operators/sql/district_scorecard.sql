SELECT * EXCLUDE (centre_count), coalesce(age_0_5 / nullif(total_enrolments, 0), 0) AS share_0_5,
       coalesce((total_demographic_updates + total_biometric_updates) / nullif(total_enrolments, 0), 0) AS total_update_ratio,
       100 * total_enrolments / nullif(population, 0) AS penetration, centre_count,
       total_enrolments + total_demographic_updates + total_biometric_updates AS total_demand,
       coalesce((total_enrolments + total_demographic_updates + total_biometric_updates) / nullif(centre_count, 0), 0)
           AS service_load_per_centre
FROM scorecard
