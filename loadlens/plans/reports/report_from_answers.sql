-- uses: labelled_targets, range_windows, report_metrics
WITH attempts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(start_utc)) AS start_utc,
                      make_timestamp(epoch_us(end_utc)) AS end_utc),
           json_extract(if(json_valid(body), body, NULL), '$.results[0]') AS result
    FROM recorded_answers
    WHERE step_seconds = 0
), judged AS (
    SELECT *, json_type(result) = 'OBJECT' AND NOT json_exists(result, '$.error') AS succeeded,
           CASE WHEN json_type(result, '$.series[0].values[0][1]')
                    IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(result ->> '$.series[0].values[0][1]' AS DOUBLE) END AS reading
    FROM attempts
), requests AS (
    SELECT endpoint, db, host_pattern, agg, measurement, start_utc, end_utc, count(*) AS tries,
           max({'at': fetched_at, 'id': answer_id, 'value': if(isfinite(reading), reading, NULL)})
               FILTER (succeeded) AS winner
    FROM judged GROUP BY ALL
), cells AS (FROM labelled_targets, range_windows, report_metrics)
SELECT target_id, range_id, metric_id, host_alias, start_time, end_time, column_name,
       CASE WHEN tries IS NULL THEN 'unanswered' WHEN winner IS NULL THEN 'failed'
            WHEN winner.value IS NULL THEN 'empty' ELSE 'ok' END AS status,
       winner.id AS answer_id, winner.value AS value
FROM cells
LEFT JOIN requests USING (endpoint, db, host_pattern, agg, measurement, start_utc, end_utc)
