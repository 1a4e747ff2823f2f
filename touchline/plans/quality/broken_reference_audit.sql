WITH links AS (
    SELECT 'registrations.member_id' AS link_name, member_id AS id, count(*) AS n,
           member_id IN (SELECT member_id FROM org_members) AS found
    FROM registrations GROUP BY member_id
    UNION ALL
    SELECT 'registrations.season_id', season_id, count(*),
           season_id IN (SELECT season_id FROM seasons)
    FROM registrations GROUP BY season_id
    UNION ALL
    SELECT 'registrations.program_id', program_id, count(*),
           program_id IN (SELECT program_id FROM programs)
    FROM registrations GROUP BY program_id
    UNION ALL
    SELECT 'seasons.program_id', program_id, count(*),
           program_id IN (SELECT program_id FROM programs)
    FROM seasons GROUP BY program_id
    UNION ALL
    SELECT 'divisions.season_id', season_id, count(*),
           season_id IN (SELECT season_id FROM seasons)
    FROM divisions GROUP BY season_id
    UNION ALL
    SELECT 'org_members.person_id', person_id, count(*),
           person_id IN (SELECT person_id FROM persons)
    FROM org_members GROUP BY person_id
    UNION ALL
    SELECT 'season_assignments.season_id', season_id, count(*),
           season_id IN (SELECT season_id FROM seasons)
    FROM season_assignments GROUP BY season_id
    UNION ALL
    SELECT 'coach_classes.season_assign_id', season_assign_id, count(*),
           season_assign_id IN (SELECT season_assign_id FROM season_assignments)
    FROM coach_classes GROUP BY season_assign_id
    UNION ALL
    SELECT 'person_object_roles.mapped_object_id', mapped_object_id, count(*),
           mapped_object_id IN (SELECT division_id FROM divisions)
    FROM person_object_roles
    WHERE lower(rtrim(role_id, ' ')) IN ('hc', 'ac')
    GROUP BY mapped_object_id
), every_link AS (
    SELECT unnest([
        'registrations.member_id', 'registrations.season_id', 'registrations.program_id',
        'seasons.program_id', 'divisions.season_id', 'org_members.person_id',
        'season_assignments.season_id', 'coach_classes.season_assign_id',
        'person_object_roles.mapped_object_id'
    ]) AS link_name
)
SELECT link_name,
       coalesce(sum(n), 0)::BIGINT AS child_rows,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (id IS NOT NULL AND NOT found), 0)::BIGINT AS orphan_rows,
       count(id) FILTER (NOT found) AS orphan_ids
FROM every_link
LEFT JOIN links USING (link_name)
GROUP BY link_name
