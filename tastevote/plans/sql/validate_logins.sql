WITH $split,
$logins
SELECT * FROM logins
