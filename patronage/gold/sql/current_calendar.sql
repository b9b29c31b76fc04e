SELECT DISTINCT * EXCLUDE (pulled_at)
FROM date_dim
WHERE pulled_at = (SELECT max(pulled_at) FROM date_dim)
