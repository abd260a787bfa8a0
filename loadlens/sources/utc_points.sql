-- The points with their instants as plain UTC timestamps, whatever the session's zone.
SELECT db, host, measurement, value,
       make_timestamp(epoch_us(ts)) AS ts,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM points
