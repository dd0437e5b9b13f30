SELECT month, CAST(sum(age_0_5) AS BIGINT) AS age_0_5
FROM prepared_enrolment
WHERE month IS NOT NULL AND district_clean IN (
    SELECT district_clean FROM age_shares WHERE total_enrolments >= 100
    ORDER BY share_0_5, state, district_clean LIMIT 12)
GROUP BY month
