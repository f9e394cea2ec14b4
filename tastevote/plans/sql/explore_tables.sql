WITH stars AS (SELECT CASE WHEN NOT isnan(rating) THEN rating END AS rating FROM ratings)
SELECT 'histogram' AS section, 'ratings' AS table_name, rating, count(*) AS n FROM stars GROUP BY rating
UNION ALL SELECT 'liked', 'ratings', NULL, count(*) FROM stars WHERE rating >= 4
UNION ALL SELECT 'disliked', 'ratings', NULL, count(*) FROM stars WHERE rating IS NULL OR rating < 4
UNION ALL SELECT 'rows', 'ratings', NULL, count(*) FROM ratings
UNION ALL SELECT 'rows', 'movies', NULL, count(*) FROM movies
UNION ALL SELECT 'columns', 'ratings', NULL, count(*) FROM (DESCRIBE ratings)
UNION ALL SELECT 'columns', 'movies', NULL, count(*) FROM (DESCRIBE movies)
