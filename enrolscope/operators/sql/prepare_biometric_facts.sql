SELECT * FROM prepared_biometric
