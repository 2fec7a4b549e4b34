WITH RECURSIVE links AS (
    SELECT a.customer_id AS from_id, b.customer_id AS to_id
    FROM customers a JOIN customers b ON a.city = b.city AND a.city <> ''
    WHERE (a.customer_name = b.customer_name AND a.customer_name <> '')
       OR (a.contact_name = b.contact_name AND a.contact_name <> ''
           AND a.address = b.address AND a.address <> '')
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, to_id FROM reached JOIN links ON from_id = other_id
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
