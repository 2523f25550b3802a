-- Each league's records per UTC week of revision.
SELECT date_trunc('week', make_timestamp(epoch_us(revised_at)))::DATE AS week_start, lgid,
    count(*) AS records,
    count(*) FILTER (epoch_us(delivered_at) - epoch_us(revised_at) > 1209600000000) AS late_records,
    count(*) FILTER (playerid IS NULL OR yearid IS NULL OR stint IS NULL) AS keyless_records,
    max(delivered_at) AS last_delivered_at
FROM (SELECT DISTINCT * FROM batting_stints)
GROUP BY week_start, lgid
