WITH changes AS (SELECT *, make_timestamp(captured)::DATE AS day FROM ${feed_changes}),
days AS (
    SELECT feed, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS capture_date
    FROM changes GROUP BY feed)
SELECT feed, capture_date, count(*) FILTER (day = capture_date) AS captured_changes,
       count(*) FILTER (day = capture_date AND captured - changed > 3600000000) AS late_changes,
       make_timestamp(max(changed)) AS newest_change,
       floor((epoch_us(capture_date + 1) - max(changed)) / 1e6)::BIGINT AS age_seconds,
       age_seconds >= 86400 AS stale
FROM days JOIN changes USING (feed)
WHERE day <= capture_date
GROUP BY feed, capture_date
