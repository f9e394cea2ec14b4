WITH $kept,
folded AS MATERIALIZED (
    SELECT *, ((row_number() OVER (ORDER BY line_no) - 1) * 5 // count(*) OVER () + 1)::INT AS fold FROM kept
),
train AS (FROM (SELECT unnest([1, 2, 3, 4, 5]) AS run, * FROM folded) WHERE fold != run),
test AS (SELECT fold AS run, * FROM folded),
$served,
judged AS (SELECT run AS part, * FROM scored),
$metrics
SELECT part AS fold, n_test, accuracy, "precision", recall, f1 FROM metrics
UNION ALL
SELECT 0, sum(n_test)::BIGINT, avg(accuracy), avg("precision"), avg(recall), avg(f1) FROM metrics
