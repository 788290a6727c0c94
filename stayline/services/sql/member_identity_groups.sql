WITH RECURSIVE contacts AS (
    SELECT member_id, nullif(lower(trim(email, ' ')), '') AS email_key,
        if(length(digits) >= 7 AND count(*) OVER (PARTITION BY digits) <= 50, digits, NULL) AS phone_key
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM service_members)
), links AS (
    SELECT a.member_id, b.member_id AS other_id FROM contacts a JOIN contacts b USING (email_key)
    UNION
    SELECT a.member_id, b.member_id FROM contacts a JOIN contacts b USING (phone_key)
), reached AS (
    SELECT member_id, member_id AS other_id FROM service_members
    UNION
    SELECT reached.member_id, links.other_id FROM reached JOIN links ON links.member_id = reached.other_id
)
SELECT member_id, min(other_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY member_id
