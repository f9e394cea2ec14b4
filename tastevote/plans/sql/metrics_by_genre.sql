WITH $split,
$served,
$genres,
judged AS (SELECT coalesce(genre, 'none') AS part, * FROM scored LEFT JOIN genres USING (movie_id)),
$metrics
SELECT part AS genre, n_test, accuracy, "precision", recall, f1 FROM metrics
