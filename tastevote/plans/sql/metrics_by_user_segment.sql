WITH $split,
$served,
segments AS (
    SELECT user_id, unnest(['gender', 'occupation', 'age']) AS dimension,
           unnest([
               lower(trim(gender, ' ')), lower(trim(occupation, ' ')),
               CASE WHEN age BETWEEN 1 AND 120 THEN (age // 10 * 10)::VARCHAR END
           ]) AS segment
    FROM users
),
judged AS (
    SELECT [dimension, coalesce(nullif(segment, ''), 'unknown')] AS part, *
    FROM scored JOIN segments USING (user_id)
),
$metrics
SELECT part[1] AS dimension, part[2] AS segment, n_test, accuracy, "precision", recall, f1 FROM metrics
