WITH RECURSIVE held AS (
    SELECT contact_id, 'email ' || lower(trim(email_address, ' ')) AS value
    FROM contacts WHERE trim(email_address, ' ') <> ''
    UNION ALL
    SELECT contact_id, 'phone ' || regexp_replace(phone_number, '[^0-9]', '', 'g')
    FROM contacts WHERE regexp_matches(phone_number, '[1-9]')
), spokes AS (
    SELECT contact_id AS a, min(contact_id) OVER (PARTITION BY value) AS b FROM held
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT contact_id, contact_id AS origin
    FROM contacts WHERE contact_id NOT IN (SELECT a FROM spokes WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = contact_id WHERE b > origin
)
SELECT contact_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT contact_id, min(origin) AS group_id FROM reached GROUP BY contact_id)
