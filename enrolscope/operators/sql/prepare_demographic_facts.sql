SELECT * FROM prepared_demographic
