-- The targets with the label that reports print for them.
SELECT *, coalesce(nullif(alias, ''), host_pattern) AS host_alias FROM targets
