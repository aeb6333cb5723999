-- The least customer that each customer can reach through shared emails.
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM customer_snapshots
    WHERE customer_id IS NOT NULL
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM held
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach
    JOIN held AS own ON own.customer_id = reach.reached
    JOIN held AS other ON other.address = own.address
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
