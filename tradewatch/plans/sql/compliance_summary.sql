WITH head AS (SELECT * FROM aml_alerts ORDER BY created_at DESC, id DESC LIMIT 1000)
SELECT count(*) AS total_alerts,
       count(*) FILTER (WHERE status = 'OPEN') AS open,
       count(*) FILTER (WHERE status = 'UNDER_REVIEW') AS under_review,
       count(*) FILTER (WHERE fintrac_reportable) AS fintrac_reportable,
       count(*) FILTER (WHERE status = 'STR_FILED') AS str_filed
FROM head
