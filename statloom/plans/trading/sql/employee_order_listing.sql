SELECT e.employee_id, order_id, last_name, first_name
FROM customer_orders o RIGHT JOIN employees e ON o.employee_id = e.employee_id
