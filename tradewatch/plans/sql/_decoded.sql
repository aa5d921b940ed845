src AS (
  SELECT msg_offset, msg_time, msg_value,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS j
  FROM trade_topic
),
decoded AS (
  SELECT msg_offset, msg_time, msg_value,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN j->>'$.event_type' END AS event_type,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j->>'$.symbol' END AS symbol,
    CASE WHEN json_type(j, '$.trade_id') IN ('UBIGINT', 'BIGINT') THEN (j->>'$.trade_id')::BIGINT END AS trade_id,
    CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR j->>'$.price' = 'NaN' THEN (j->>'$.price')::DOUBLE END AS price,
    CASE WHEN json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR j->>'$.quantity' = 'NaN' THEN (j->>'$.quantity')::DOUBLE END AS quantity,
    CASE WHEN json_type(j, '$.notional_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR j->>'$.notional_value' = 'NaN' THEN (j->>'$.notional_value')::DOUBLE END AS notional_value,
    CASE WHEN json_type(j, '$.is_buyer_maker') = 'BOOLEAN' THEN (j->>'$.is_buyer_maker')::BOOLEAN END AS is_buyer_maker,
    CASE WHEN json_type(j, '$.trade_time_ms') IN ('UBIGINT', 'BIGINT') THEN (j->>'$.trade_time_ms')::BIGINT END AS trade_time_ms,
    CASE WHEN json_type(j, '$.trade_time_iso') = 'VARCHAR' THEN j->>'$.trade_time_iso' END AS trade_time_iso,
    CASE WHEN json_type(j, '$.ingested_at') = 'VARCHAR' THEN j->>'$.ingested_at' END AS ingested_at
  FROM src
)
