, kinds AS (
    SELECT fact, month, coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0) AS total,
           CASE WHEN regexp_matches(source_file, '_rev[0-9]+\.csv$') THEN 'revision'
                WHEN regexp_matches(split_part(source_file, '_', 2), '^[0-9]{6}$') AND len(string_split(source_file, '_')) > 2
                     AND split_part(source_file, '_', 2) > replace(month, '-', '') THEN 'late'
                ELSE 'first' END AS kind
    FROM prepared WHERE month IS NOT NULL
),
sums AS (
    SELECT fact, month, count(*) FILTER (WHERE kind = 'first') AS first_lines,
           count(*) FILTER (WHERE kind = 'late') AS late_lines, count(*) FILTER (WHERE kind = 'revision') AS revision_lines,
           CAST(coalesce(sum(total) FILTER (WHERE kind = 'first'), 0) AS BIGINT) AS first_total,
           CAST(coalesce(sum(total) FILTER (WHERE kind = 'late'), 0) AS BIGINT) AS late_total,
           CAST(coalesce(sum(total) FILTER (WHERE kind = 'revision'), 0) AS BIGINT) AS revision_total,
           CAST(sum(total) AS BIGINT) AS final_total
    FROM kinds GROUP BY fact, month
)
SELECT *, (late_total + revision_total) / nullif(first_total, 0) AS change_share FROM sums
