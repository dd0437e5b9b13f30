SELECT * FROM prepared_enrolment
