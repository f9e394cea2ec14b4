WITH $file_users
SELECT * EXCLUDE (line_id) FROM file_users
