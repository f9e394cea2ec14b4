$split,
profiles AS (FROM train),
$candidates
