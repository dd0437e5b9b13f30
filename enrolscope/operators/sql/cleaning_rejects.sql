SELECT fact, CASE WHEN state IS NULL THEN 'state' ELSE 'district' END AS reason, raw_date AS date,
       raw_state AS state, district, raw_pincode AS pincode, source_file, received_at
FROM cleaned WHERE state IS NULL OR district_clean IS NULL
