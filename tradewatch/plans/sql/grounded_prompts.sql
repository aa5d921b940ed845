WITH {{decoded}}, {{scored}},
q AS (
  SELECT question_id, question, asked_at,
         CASE WHEN symbol IS NULL OR symbol = '' THEN NULL ELSE upper(symbol) END AS scope
  FROM analyst_questions
),
probe AS (
  SELECT q.question_id, q.asked_at, i.symbol AS wsym, upper(i.symbol) AS k
  FROM q, (SELECT symbol FROM instruments WHERE watched) i
),
latest AS (
  SELECT p.question_id, p.wsym,
         arg_max({'vwap': f.vwap, 'zscore': f.price_zscore, 'ms': f.trade_time_ms},
                 {'ms': f.trade_time_ms, 'tid': coalesce(f.trade_id, -9223372036854775807), 'o': f.msg_offset}) AS s
  FROM probe p JOIN flagged f ON upper(f.symbol) = p.k AND f.trade_time_ms * 1000 <= epoch_us(p.asked_at)
  GROUP BY p.question_id, p.wsym
),
live AS (
  SELECT p.question_id, p.wsym,
         CASE WHEN l.s.ms * 1000 > epoch_us(p.asked_at) - 300000000 THEN l.s.vwap END AS vwap,
         CASE WHEN l.s.ms * 1000 > epoch_us(p.asked_at) - 300000000 THEN l.s.zscore END AS zscore
  FROM probe p LEFT JOIN latest l ON p.question_id = l.question_id AND p.wsym = l.wsym
),
board AS (
  SELECT question_id,
         string_agg(wsym || ': VWAP='
                    || CASE WHEN vwap IS NULL THEN 'None' WHEN isnan(vwap) THEN 'nan'
                            ELSE regexp_replace(regexp_replace(printf('%.6f', round(vwap, 6)), '0+$', ''), '\.$', '.0') END
                    || ', Z-Score='
                    || CASE WHEN zscore IS NULL THEN 'None' WHEN isnan(zscore) THEN 'nan'
                            ELSE regexp_replace(regexp_replace(printf('%.6f', round(zscore, 6)), '0+$', ''), '\.$', '.0') END,
                    chr(10) ORDER BY wsym) AS body
  FROM live GROUP BY question_id
),
active AS (
  SELECT q.question_id,
         (SELECT count(*) FROM flagged f WHERE f.is_anomalous AND f.trade_time_ms * 1000 <= epoch_us(q.asked_at)) AS n
  FROM q
),
stored AS (
  SELECT msg_offset, trade_id, symbol, epoch_ms(ws)::TIMESTAMPTZ AS window_start,
         epoch_ms(ws + 30000)::TIMESTAMPTZ AS window_end,
         vwap::VARCHAR::DECIMAL(20,8) AS vwap, price_zscore::VARCHAR::DECIMAL(10,4) AS price_zscore,
         epoch_ms(ws + 30000)::TIMESTAMPTZ AS computed_at
  FROM flagged
  WHERE is_anomalous AND symbol IS NOT NULL AND vwap IS NOT NULL AND length(symbol) <= 20
    AND isfinite(vwap) AND isfinite(total_volume) AND isfinite(price_zscore) AND isfinite(volume_zscore)
    AND abs(price_zscore) < 999999.99995 AND abs(volume_zscore) < 999999.99995
),
scopes AS (SELECT DISTINCT scope FROM q),
lines AS (
  SELECT s.scope, st.*,
         row_number() OVER (PARTITION BY s.scope ORDER BY st.computed_at DESC, st.trade_id DESC, st.msg_offset DESC) AS rk
  FROM scopes s JOIN stored st ON s.scope IS NULL OR st.symbol = s.scope
),
sig AS (
  SELECT scope, string_agg('Symbol: ' || symbol || ' | VWAP: ' || vwap::VARCHAR || ' | Price Z-Score: '
                           || price_zscore::VARCHAR || ' | Anomalous: True | Window: '
                           || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '+00:00 to '
                           || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '+00:00', chr(10) ORDER BY rk) AS body
  FROM lines WHERE rk <= 10 GROUP BY scope
),
alerts AS (
  SELECT string_agg('Alert: ' || coalesce(alert_type, 'None') || ' | Symbol: ' || coalesce(symbol, 'None')
                    || ' | Severity: ' || coalesce(severity, 'None') || ' | Reportable: '
                    || CASE WHEN fintrac_reportable IS NULL THEN 'None' WHEN fintrac_reportable THEN 'True' ELSE 'False' END
                    || ' | Status: ' || coalesce(status, 'None'), chr(10) ORDER BY rk) AS body
  FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rk FROM aml_alerts) WHERE rk <= 10
)
SELECT q.question_id, q.scope,
       'Here is the current live market risk and compliance data:' || chr(10) || chr(10)
       || '=== LIVE RISK SIGNALS ===' || chr(10) || coalesce(b.body || chr(10), '')
       || 'Active Alerts: ' || a.n::VARCHAR || chr(10)
       || CASE WHEN g.body IS NULL THEN chr(10) || 'No risk signals in database yet.'
               ELSE chr(10) || '=== RECENT RISK SIGNALS ===' || chr(10) || g.body END
       || chr(10)
       || CASE WHEN (SELECT body FROM alerts) IS NULL THEN chr(10) || 'No alerts currently active.'
               ELSE chr(10) || '=== RECENT ALERTS ===' || chr(10) || (SELECT body FROM alerts) END
       || chr(10) || chr(10) || 'Based on this live data, please answer the following compliance question:'
       || chr(10) || chr(10) || q.question AS prompt
FROM q JOIN active a USING (question_id) LEFT JOIN board b USING (question_id)
LEFT JOIN sig g ON q.scope IS NOT DISTINCT FROM g.scope
