WITH $rating_fields
SELECT file_name, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good AND trim(text, ' ') != '') AS n_rejected,
       count(*) FILTER (trim(text, ' ') = '') AS n_blank, count(*) FILTER (good AND liked = 1) AS n_liked
FROM rating_fields
GROUP BY file_name
