SELECT s.state, s.age_0_5, s.age_5_17, s.age_18_greater, s.total_enrolments,
       CASE WHEN s.total_enrolments = 0 THEN 0.0 ELSE s.age_0_5 / s.total_enrolments END AS early_childhood_share,
       CASE WHEN s.total_enrolments = 0 THEN 0.0 ELSE s.age_5_17 / s.total_enrolments END AS late_childhood_share,
       coalesce(g.geo, s.state) AS state_geo
FROM (SELECT state, CAST(sum(age_0_5) AS BIGINT) AS age_0_5, CAST(sum(age_5_17) AS BIGINT) AS age_5_17,
             CAST(sum(age_18_greater) AS BIGINT) AS age_18_greater, CAST(sum(total_enrolments) AS BIGINT) AS total_enrolments
      FROM age_shares GROUP BY state) s
LEFT JOIN geo_alias g ON g.canon = s.state
