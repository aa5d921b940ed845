SELECT request_id, 'ALERT_QUERY' AS event_type, NULL::VARCHAR AS alert_id, 'api' AS actor,
       'Queried alerts status=' || coalesce(status, 'None') || ' limit=' || coalesce(row_limit, 50)::VARCHAR AS action,
       NULL::VARCHAR AS metadata, requested_at AS created_at
FROM alert_requests WHERE row_limit IS NULL OR row_limit <= 200
