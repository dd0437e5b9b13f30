SELECT n.raw_state, n.state FROM state_names n
JOIN (SELECT DISTINCT state FROM raw_lines) r ON r.state IS NOT DISTINCT FROM n.raw_state
