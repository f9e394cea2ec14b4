variants AS (SELECT 0.1::DOUBLE AS variant),
$scored
