WITH checked AS (
    SELECT *,
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR phone_number IS NULL THEN 'missing'
            WHEN length(rtrim(first_name, ' ')) > 20 OR length(rtrim(last_name, ' ')) > 20
                OR length(rtrim(phone_number, ' ')) > 15 OR length(rtrim(email_address, ' ')) > 50
                THEN 'too_long'
        END AS reject_reason
    FROM contacts
)
SELECT contact_id,
    CASE WHEN reject_reason IS NULL
        THEN count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY contact_id)
    END AS client_id,
    first_name, last_name, phone_number, email_address, reject_reason
FROM checked
