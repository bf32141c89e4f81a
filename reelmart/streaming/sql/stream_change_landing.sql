SELECT *, changed_at::DATE AS change_date
FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at,
                                 make_timestamp(epoch_us(captured_at)) AS captured_at)
      FROM film_changes)
