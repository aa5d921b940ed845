WITH {{envelopes}}
SELECT question_id, event_type, alert_id, actor, action, metadata, created_at FROM analyst_events
