SELECT * FROM user_details SEMI JOIN user_details known USING (user_id)
