WITH {{decoded}}
SELECT msg_offset, msg_time, event_type, symbol, trade_id, price, quantity, notional_value,
       is_buyer_maker, trade_time_ms, epoch_ms(trade_time_ms)::TIMESTAMPTZ AS trade_time,
       trade_time_iso, ingested_at
FROM decoded
