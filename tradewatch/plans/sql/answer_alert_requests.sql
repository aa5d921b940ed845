WITH req AS (
  SELECT request_id, coalesce(row_limit, 50) AS lim,
         CASE WHEN status IS NULL OR status = '' THEN NULL ELSE upper(status) END AS f
  FROM alert_requests WHERE (row_limit IS NULL OR row_limit <= 200) AND coalesce(row_limit, 50) > 0
), ranked AS (
  SELECT r.request_id, r.lim, a.id,
         row_number() OVER (PARTITION BY r.request_id ORDER BY a.created_at DESC, a.id DESC) AS rank
  FROM req r JOIN aml_alerts a ON r.f IS NULL OR a.status = r.f
)
SELECT request_id, rank::INTEGER AS rank, id FROM ranked WHERE rank <= lim
