$dataset,
$sides
