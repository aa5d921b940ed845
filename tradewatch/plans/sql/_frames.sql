f AS (
  SELECT *, coalesce(frame_kind = 'binary' OR payload IS NULL
                     OR length(regexp_replace(payload, '\s', '', 'g')) <= 1, false) AS dropped
  FROM trade_frames
),
p AS (SELECT *, CASE WHEN NOT dropped AND json_valid(payload) THEN payload END AS j FROM f),
t AS (
  SELECT *, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.data') IS NOT NULL
                 THEN json_extract(j, '$.data') ELSE j END AS tr
  FROM p
),
o AS (
  SELECT *,
    CASE WHEN dropped THEN 'dropped'
         WHEN j IS NULL THEN 'invalid_json'
         WHEN json_type(tr) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(tr, '$.s'), 'NULL') = 'NULL' OR coalesce(json_type(tr, '$.t'), 'NULL') = 'NULL'
           OR coalesce(json_type(tr, '$.p'), 'NULL') = 'NULL' OR coalesce(json_type(tr, '$.q'), 'NULL') = 'NULL'
           OR coalesce(json_type(tr, '$.T'), 'NULL') = 'NULL' OR coalesce(json_type(tr, '$.m'), 'NULL') = 'NULL'
           THEN 'missing_key'
         WHEN NOT coalesce(regexp_full_match(tr->>'$.p', '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), false)
           OR NOT coalesce(regexp_full_match(tr->>'$.q', '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), false)
           OR NOT isfinite(TRY_CAST(tr->>'$.p' AS DOUBLE)) OR NOT isfinite(TRY_CAST(tr->>'$.q' AS DOUBLE))
           THEN 'bad_number'
         ELSE 'accepted' END AS outcome
  FROM t
)
