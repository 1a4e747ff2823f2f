WITH RECURSIVE walk AS (
    SELECT registration_id, registration_id AS here,
           originally_submitted_registration_id AS next_id,
           [registration_id] AS path
    FROM registrations
    WHERE originally_submitted_registration_id IS NOT NULL
    UNION ALL
    SELECT w.registration_id, r.registration_id, r.originally_submitted_registration_id,
           list_append(w.path, r.registration_id)
    FROM walk w
    JOIN registrations r ON r.registration_id = w.next_id
    WHERE NOT list_contains(w.path, w.next_id)
)
SELECT registration_id,
       CASE WHEN next_id IS NULL OR next_id = here THEN 'resolved'
            WHEN list_contains(path, next_id) THEN 'cycle'
            ELSE 'broken'
       END AS outcome,
       if(outcome = 'resolved', here, NULL) AS root_registration_id,
       if(outcome = 'resolved', len(path) - 1, NULL) AS hops
FROM walk
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY registration_id)
