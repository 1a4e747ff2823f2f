WITH RECURSIVE claimed AS (
    SELECT *
    FROM registrations
    WHERE bgc_active = 1 AND lower(rtrim(bgc_status, ' ')) = 'completed_previously'
), walk AS (
    SELECT registration_id AS claim_id, registration_id, member_id, bgc_submitted_date,
           originally_submitted_bgc_form_id AS next_id, [registration_id] AS path
    FROM claimed
    UNION ALL
    SELECT w.claim_id, r.registration_id, r.member_id, r.bgc_submitted_date,
           r.originally_submitted_bgc_form_id, list_append(w.path, r.registration_id)
    FROM walk w
    JOIN registrations r ON r.registration_id = w.next_id
    WHERE w.bgc_submitted_date IS NULL AND NOT list_contains(w.path, w.next_id)
)
SELECT c.registration_id,
       w.registration_id AS source_registration_id,
       w.bgc_submitted_date AS source_submitted_date,
       len(w.path) - 1 AS hops,
       if(w.claim_id IS NULL, NULL, coalesce(w.member_id = c.member_id, false)) AS same_member
FROM claimed c
LEFT JOIN walk w ON w.claim_id = c.registration_id AND w.bgc_submitted_date IS NOT NULL
