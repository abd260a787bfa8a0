-- uses: load_responses
SELECT s.server, measurement, fn, ts, value, response_id,
       make_timestamp(epoch_us(r.fetched_at)) AS fetched_at
FROM load_responses s JOIN responses r USING (response_id)
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.server, measurement, fn, ts
    ORDER BY r.fetched_at DESC, response_id DESC, result_no DESC, series_no DESC, pair_no DESC
) = 1
