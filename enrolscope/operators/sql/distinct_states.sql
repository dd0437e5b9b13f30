SELECT DISTINCT state FROM prepared_enrolment
