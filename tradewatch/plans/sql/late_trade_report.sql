WITH {{decoded}},
w AS (SELECT *, trade_time_ms - ((trade_time_ms % 30000) + 30000) % 30000 + 30000 AS end_ms
      FROM decoded WHERE trade_time_ms IS NOT NULL)
SELECT msg_offset, symbol, trade_id, epoch_ms(end_ms)::TIMESTAMPTZ AS window_end, msg_time,
       floor((epoch_us(msg_time) - end_ms * 1000) / 1000)::BIGINT AS lateness_ms
FROM w WHERE epoch_us(msg_time) >= end_ms * 1000
