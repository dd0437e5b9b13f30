SELECT * FROM district_ratios
