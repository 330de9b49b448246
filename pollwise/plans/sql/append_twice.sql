SELECT request_id AS id, user_name AS txt FROM id_requests UNION ALL SELECT request_id AS id, user_name AS txt FROM id_requests
