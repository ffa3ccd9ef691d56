SELECT customer_id, first_name, last_name, date_of_birth,
    (2024 - year(date_of_birth))::INT AS current_age
FROM customer_profiles
LEFT JOIN contacts USING (contact_id)
