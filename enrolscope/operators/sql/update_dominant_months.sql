SELECT CAST(count(*) AS BIGINT) AS months FROM balance WHERE update_share > 0.5
