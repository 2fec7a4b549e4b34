SELECT last_name, count(*) AS n_orders
FROM customer_orders JOIN employees USING (employee_id)
GROUP BY last_name
HAVING count(*) > 10
