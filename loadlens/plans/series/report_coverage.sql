-- uses: range_windows, range_samples
WITH names AS (
    SELECT DISTINCT measurement FROM metric_lists
    WHERE agg = 'max' AND NOT contains(measurement, '\w*')
), buckets AS (
    SELECT target_id, range_id, measurement,
           unnest(generate_series(time_bucket(INTERVAL 10 SECOND, start_utc), end_utc,
                                  INTERVAL 10 SECOND)) AS bucket_start
    FROM targets, range_windows, names
    WHERE start_utc <= end_utc
), filled AS (
    SELECT DISTINCT target_id, range_id, measurement, bucket_start, 'x' AS mark FROM range_samples
), strips AS (
    SELECT target_id, range_id, measurement, count(*) AS bucket_count,
           count(mark) AS filled_buckets,
           string_agg(coalesce(mark, '.'), '' ORDER BY bucket_start) AS strip_of_marks
    FROM buckets LEFT JOIN filled USING (target_id, range_id, measurement, bucket_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (strip_of_marks),
       list_max([length(hole) FOR hole IN string_split(strip_of_marks, 'x')]) AS longest_hole
FROM strips
