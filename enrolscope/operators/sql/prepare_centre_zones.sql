SELECT district_clean, centre_count FROM zones
