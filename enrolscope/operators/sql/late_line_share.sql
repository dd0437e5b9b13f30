SELECT fact, file_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE lag > 0) AS BIGINT) AS late_lines,
       count(*) FILTER (WHERE lag > 0) / count(*) AS late_share,
       avg(CASE WHEN lag > 0 THEN lag END) AS mean_months_late
FROM (
    SELECT fact, file_month,
           (CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER))
         - (CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER)) AS lag
    FROM (SELECT fact, month,
                 CASE WHEN regexp_matches(source_file, '_([0-9]{4})([0-9]{2})_')
                      THEN regexp_extract(source_file, '_([0-9]{4})([0-9]{2})_', 1) || '-'
                           || regexp_extract(source_file, '_([0-9]{4})([0-9]{2})_', 2) END AS file_month
          FROM prepared WHERE month IS NOT NULL)
    WHERE file_month IS NOT NULL
)
GROUP BY fact, file_month
