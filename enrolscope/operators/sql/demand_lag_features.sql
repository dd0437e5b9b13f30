SELECT month, state, district_clean, age_0_5, age_5_17, age_18_greater, bio_age_5_17, bio_age_17_,
       age_0_5_lag_1, age_5_17_lag_1, age_18_greater_lag_1, bio_age_5_17_lag_1, bio_age_17__lag_1,
       age_0_5_lag_3, age_5_17_lag_3, age_18_greater_lag_3, bio_age_5_17_lag_3, bio_age_17__lag_3,
       age_0_5_lag_6, age_5_17_lag_6, age_18_greater_lag_6, bio_age_5_17_lag_6, bio_age_17__lag_6
FROM lagged
