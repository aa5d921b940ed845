WITH {{frames}}
SELECT frame_id, received_at, payload, outcome AS reject_reason
FROM o WHERE outcome NOT IN ('dropped', 'accepted')
