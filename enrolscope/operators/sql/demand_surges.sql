, district_months AS (
    SELECT p.fact, p.month, p.state, c.district_code,
           CAST(sum(coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0)) AS BIGINT) AS total
    FROM prepared p JOIN crosswalk c ON c.state = p.state AND c.district_clean = p.district_clean
    WHERE p.month IS NOT NULL AND c.district_code IS NOT NULL GROUP BY p.fact, p.month, p.state, c.district_code
)
SELECT n.*, count(*) AS earlier_months, avg(e.total) AS usual, avg(e.total) + 3 * stddev_samp(e.total) AS threshold
FROM district_months n
JOIN district_months e ON e.fact = n.fact AND e.state = n.state AND e.district_code = n.district_code AND e.month < n.month
GROUP BY n.fact, n.month, n.state, n.district_code, n.total
HAVING count(*) >= 6 AND n.total > avg(e.total) + 3 * stddev_samp(e.total)
