, same_file AS (
    SELECT fact, month, state, district_clean, raw_date, raw_state, district, raw_pincode, m1, m2, m3, source_file, count(*) AS n
    FROM prepared GROUP BY ALL
),
same_line AS (
    SELECT fact, month, state, district_clean, raw_date, raw_state, district, raw_pincode, m1, m2, m3, sum(n) AS delivered, max(n) AS settled
    FROM same_file GROUP BY ALL
),
valued AS (SELECT *, coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0) AS total FROM same_line)
SELECT fact, month, state, district_clean, CAST(sum(delivered) AS BIGINT) AS delivered_lines, CAST(sum(settled) AS BIGINT) AS settled_lines,
       CAST(sum(delivered * total) AS BIGINT) AS delivered_total, CAST(sum(settled * total) AS BIGINT) AS settled_total
FROM valued GROUP BY fact, month, state, district_clean
