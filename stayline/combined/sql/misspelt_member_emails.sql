-- levenshtein counts bytes here, so a pair with wider characters is first spelt with one byte for each.
WITH accounts AS (
    SELECT 'room_members' AS table_name, member_id, lower(trim(email, ' ')) AS email_key FROM room_members
    UNION ALL
    SELECT 'service_members', member_id, lower(trim(email, ' ')) FROM service_members
), pairs AS (
    SELECT a.*, b.email_key AS other, a.email_key || b.email_key AS both_keys
    FROM accounts a, accounts b
    WHERE a.email_key <> '' AND b.email_key <> '' AND abs(length(a.email_key) - length(b.email_key)) <= 2
), respelt AS (
    SELECT *, array_to_string(list_distinct(string_split(both_keys, '')), '') AS wide,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS narrow
    FROM pairs WHERE strlen(both_keys) > length(both_keys)
), distances AS (
    SELECT *, levenshtein(email_key, other) AS distance FROM pairs WHERE strlen(both_keys) = length(both_keys)
    UNION ALL BY NAME
    SELECT *, levenshtein(translate(email_key, wide, narrow), translate(other, wide, narrow)) AS distance FROM respelt
)
SELECT table_name, member_id, email_key, count(*) AS num_matches, first(other ORDER BY distance, other) AS nearest_key,
    min(distance)::INT AS distance
FROM distances WHERE distance BETWEEN 1 AND 2
GROUP BY ALL
