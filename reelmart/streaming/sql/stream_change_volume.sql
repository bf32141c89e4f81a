SELECT date_trunc('hour', changed_at) AS hour_start, op, count(*) AS change_count,
       count(DISTINCT film_id) AS film_count,
       floor(max(epoch_us(captured_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM ${stream_change_landing} GROUP BY ALL
