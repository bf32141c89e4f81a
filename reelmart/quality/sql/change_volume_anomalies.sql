WITH changes AS (SELECT *, make_timestamp(changed)::DATE AS change_date FROM ${feed_changes}),
days AS (
    SELECT feed, unnest(generate_series(min(change_date), max(change_date), INTERVAL 1 DAY))::DATE AS change_date
    FROM changes GROUP BY feed),
counts AS (
    SELECT feed, change_date, count(change_id) AS change_count
    FROM days LEFT JOIN changes USING (feed, change_date) GROUP BY ALL),
compared AS (
    SELECT *, (SELECT median(change_count)::BIGINT FROM counts week
               WHERE week.feed = c.feed AND c.change_date - week.change_date BETWEEN 1 AND 7
               HAVING count(*) = 7) AS baseline
    FROM counts c)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN change_count > 2 * baseline THEN 'spike'
               WHEN change_count < baseline / 2 THEN 'drop' ELSE 'normal' END AS status
FROM compared
