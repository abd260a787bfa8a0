-- uses: run_samples
WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY run_id, host, measurement) AS median_value
    FROM run_samples
    WHERE host IS NOT NULL
      AND measurement IN (SELECT measurement FROM metric_lists WHERE agg = 'max')
), scaled AS (
    SELECT *,
           median(abs(value - median_value)) OVER (PARTITION BY run_id, host, measurement) AS mad,
           mad > 0 AND 0.6745 * (value - median_value) > 3.5 * mad AS is_spike
    FROM centred
)
SELECT run_id, host, measurement, median_value, mad, count(*) FILTER (is_spike) AS spike_count,
       max(value) AS max_value, max(value) FILTER (NOT is_spike) AS max_without_spikes
FROM scaled
GROUP BY ALL
HAVING count(*) >= 10
