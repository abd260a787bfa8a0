-- uses: load_transform_specs
WITH RECURSIVE rules AS (
    FROM load_transform_specs WHERE status = 'ok'
), listings AS (
    SELECT path, spec_dir, position, unnest(inputs) AS name,
           if(op = 'sum', 1, 1 / len(inputs)) AS share
    FROM rules
), edges AS (
    SELECT *, (SELECT arg_max(maker.path, maker.position) FROM rules maker
               WHERE maker.spec_dir = listings.spec_dir AND maker.new_column = listings.name
                 AND maker.position < listings.position) AS source
    FROM listings
), chains AS (
    SELECT path, name AS base_column, share AS weight, 1 AS depth FROM edges WHERE source IS NULL
    UNION ALL
    SELECT edges.path, base_column, sum(share * weight), depth + 1
    FROM chains JOIN edges ON edges.source = chains.path
    GROUP BY ALL
)
SELECT path, base_column, sum(weight) AS weight, max(depth) AS depth FROM chains GROUP BY ALL
