movie_text AS MATERIALIZED (
    SELECT line_id,
           coalesce(
               array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line), '..')], ''), ''
           ) AS line
    FROM movie_lines
)
