$listed,
dataset AS MATERIALIZED (
    FROM listed QUALIFY count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 20
)
