SELECT * FROM $check_failing_rows WHERE check_name = 'between'
