SELECT confirmation_id, booking_id, amount_paid, date_of_payment,
    lag(confirmation_id) OVER alike AS previous_confirmation_id
FROM (SELECT DISTINCT * FROM booking_payments)
WHERE booking_id IS NOT NULL AND date_of_payment IS NOT NULL AND amount_paid > 0
WINDOW alike AS (PARTITION BY booking_id, amount_paid ORDER BY date_of_payment, confirmation_id)
QUALIFY date_of_payment - lag(date_of_payment) OVER alike <= INTERVAL 10 MINUTES
