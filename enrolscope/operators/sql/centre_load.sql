SELECT * FROM centre_load
