WITH RECURSIVE holders AS (
    SELECT DISTINCT person_id, address
    FROM ${email_contacts}
    JOIN persons USING (person_id)
    WHERE address <> ''
), reachable AS (
    SELECT person_id, person_id AS other_id FROM persons
    UNION
    SELECT r.person_id, theirs.person_id
    FROM reachable r
    JOIN holders own ON own.person_id = r.other_id
    JOIN holders theirs ON theirs.address = own.address
)
SELECT person_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY person_id
