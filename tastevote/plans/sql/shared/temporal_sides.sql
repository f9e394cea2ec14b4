$dataset,
sides AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY rated_at DESC, line_no DESC) <= (count(*) OVER () + 4) // 5 AS is_test
    FROM dataset
)
