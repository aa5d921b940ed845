SELECT reviewed_by, count(*) AS reviewed, count(*) FILTER (WHERE status = 'ESCALATED') AS escalated,
       count(*) FILTER (WHERE status = 'STR_FILED') AS str_filed,
       avg((epoch_us(reviewed_at) - epoch_us(created_at)) / 3600000000.0) AS mean_review_hours
FROM aml_alerts WHERE reviewed_by IS NOT NULL GROUP BY reviewed_by
