WITH staged AS (
    SELECT customer_id AS source_id,
        contacts.last_name AS first_name, middle_name, contacts.first_name AS last_name,
        gender, date_of_birth + INTERVAL 1 YEAR AS date_of_birth,
        phone_number, '1' || coalesce(email_address, '') AS email_address
    FROM customer_profiles
    JOIN contacts USING (contact_id)
), checked AS (
    SELECT *, TIMESTAMP '2024-01-28 10:30:00' AS sign_up_date,
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR gender IS NULL OR date_of_birth IS NULL
                OR phone_number IS NULL OR email_address IS NULL THEN 'missing'
            WHEN length(rtrim(first_name, ' ')) > 20 OR length(rtrim(middle_name, ' ')) > 20
                OR length(rtrim(last_name, ' ')) > 20 OR length(rtrim(phone_number, ' ')) > 30
                OR length(rtrim(email_address, ' ')) > 40 THEN 'too_long'
            WHEN upper(rtrim(gender, ' ')) NOT IN ('M', 'F') THEN 'gender'
        END AS reject_reason
    FROM staged
)
SELECT source_id,
    CASE WHEN reject_reason IS NULL
        THEN (SELECT max(customer_id) FROM customer_profiles)
            + count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY source_id)
    END AS customer_id,
    * EXCLUDE (source_id)
FROM checked
