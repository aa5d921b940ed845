WITH {{decoded}}, {{scored}}, {{latest}},
fmt_live AS (
  SELECT symbol,
         CASE WHEN vwap IS NULL THEN 'None' WHEN isnan(vwap) THEN 'nan'
              ELSE regexp_replace(regexp_replace(printf('%.6f', round(vwap, 6)), '0+$', ''), '\.$', '.0') END AS v,
         CASE WHEN zscore IS NULL THEN 'None' WHEN isnan(zscore) THEN 'nan'
              ELSE regexp_replace(regexp_replace(printf('%.6f', round(zscore, 6)), '0+$', ''), '\.$', '.0') END AS z
  FROM live
),
board AS (
  SELECT string_agg(i.symbol || ': VWAP=' || coalesce(l.v, 'None') || ', Z-Score=' || coalesce(l.z, 'None'), chr(10)
                    ORDER BY i.symbol) AS body
  FROM instruments i LEFT JOIN fmt_live l ON upper(i.symbol) = l.symbol
  WHERE i.watched
),
board_text AS (
  SELECT '=== LIVE RISK SIGNALS ===' || chr(10) || body || chr(10) || 'Active Alerts: '
         || (SELECT count(*) FILTER (WHERE is_anomalous AND trade_time_ms <= (SELECT max(trade_time_ms) FROM decoded)) FROM flagged)::VARCHAR AS t
  FROM board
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
scopes AS (
  SELECT DISTINCT upper(symbol) AS scope FROM analyst_questions WHERE symbol IS NOT NULL AND symbol <> ''
  UNION ALL SELECT NULL
),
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
SELECT s.scope,
       (SELECT t FROM board_text) || chr(10)
       || CASE WHEN g.body IS NULL THEN chr(10) || 'No risk signals in database yet.'
               ELSE chr(10) || '=== RECENT RISK SIGNALS ===' || chr(10) || g.body END
       || chr(10)
       || CASE WHEN (SELECT body FROM alerts) IS NULL THEN chr(10) || 'No alerts currently active.'
               ELSE chr(10) || '=== RECENT ALERTS ===' || chr(10) || (SELECT body FROM alerts) END AS context
FROM scopes s LEFT JOIN sig g ON s.scope IS NOT DISTINCT FROM g.scope
