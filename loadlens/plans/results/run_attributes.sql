-- Without lookarounds: a key is what follows the first '#' of a piece that ends at a ':'. If it
-- ends in '#' itself, an empty key follows. Values are found likewise, with the two marks swapped.
WITH folders AS (
    SELECT DISTINCT split_part(path, '/', 1) AS root, split_part(path, '/', 2) AS dir
    FROM result_files
    WHERE path LIKE '%/%/%'
), pieces AS (
    SELECT *,
           [p[strpos(p, '#') + 1:] FOR p IN string_split(dir, ':')[:-2] IF contains(p, '#')] AS ks,
           [p[strpos(p, ':') + 1:] FOR p IN string_split(dir, '#')[:-2] IF contains(p, ':')] AS vs
    FROM folders
), matches AS (
    SELECT root, dir, flatten([if(ends_with(k, '#'), [k, ''], [k]) FOR k IN ks]) AS all_keys,
           flatten([if(ends_with(v, ':'), [v, ''], [v]) FOR v IN vs]) AS all_values
    FROM pieces
), pairs AS (
    SELECT root, dir, generate_subscripts(all_keys, 1) AS place,
           unnest(all_keys) AS attr_key, unnest(all_values) AS attr_value
    FROM matches
)
SELECT root, dir, attr_key,
       (row_number() OVER (PARTITION BY root, dir ORDER BY min(place)))::INT AS position,
       arg_max(attr_value, place) AS attr_value
FROM pairs
WHERE attr_key IS NOT NULL AND attr_value IS NOT NULL
GROUP BY root, dir, attr_key
