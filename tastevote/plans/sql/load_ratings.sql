WITH $rating_fields
SELECT user_id, movie_id, rating, rated_at, liked FROM rating_fields WHERE good
