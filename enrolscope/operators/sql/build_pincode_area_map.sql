SELECT pincode, area_type FROM area_map
