SELECT count(*) AS n_lines, count(amount) AS n_priced_lines, sum(amount)::DECIMAL(38, 2) AS revenue
FROM (SELECT price::DECIMAL(38, 2) * quantity AS amount
      FROM order_details LEFT JOIN products USING (product_id))
