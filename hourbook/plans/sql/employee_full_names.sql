SELECT user_id, first_name || ' ' || last_name AS employee_name FROM user_details
