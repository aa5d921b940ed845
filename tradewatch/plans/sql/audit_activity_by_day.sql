SELECT created_at::DATE AS event_date, event_type, actor, count(*) AS events,
       count(*) FILTER (WHERE metadata IS NOT NULL AND NOT regexp_full_match(metadata, '\s*\{\s*\}\s*')) AS with_metadata
FROM audit_log GROUP BY 1, 2, 3
