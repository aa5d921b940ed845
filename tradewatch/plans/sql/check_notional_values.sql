WITH {{decoded}},
e AS (SELECT *, price * quantity AS expected FROM decoded WHERE trade_id IS NOT NULL)
SELECT msg_offset, symbol, trade_id, price, quantity, notional_value, expected
FROM e
WHERE (notional_value IS NULL) <> (expected IS NULL)
   OR (notional_value IS NOT NULL AND expected IS NOT NULL AND (
        isnan(notional_value) <> isnan(expected)
        OR (NOT isnan(notional_value) AND NOT isnan(expected) AND notional_value <> expected
            AND abs(notional_value - expected) > 1e-9 * greatest(abs(notional_value), abs(expected)))))
