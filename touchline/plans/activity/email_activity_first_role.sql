SELECT org_id, season_id, sum(COLUMNS('_sent_today$'))::BIGINT
FROM ${weekly_mail}
JOIN ${address_credits} USING (address)
WHERE person_object_role_id IN (
    SELECT min(person_object_role_id)
    FROM person_object_roles
    WHERE deleted_flag = 0
    GROUP BY member_id
)
GROUP BY org_id, season_id
