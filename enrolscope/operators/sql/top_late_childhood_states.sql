SELECT CAST(row_number() OVER (ORDER BY late_childhood_share DESC, state) AS INTEGER) AS rank, state,
       late_childhood_share, early_childhood_share
FROM (SELECT state, sum(age_5_17) / sum(total_enrolments) AS late_childhood_share,
             sum(age_0_5) / sum(total_enrolments) AS early_childhood_share
      FROM age_shares GROUP BY state)
ORDER BY rank LIMIT 5
