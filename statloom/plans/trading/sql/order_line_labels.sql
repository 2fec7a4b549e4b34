SELECT order_detail_id, order_id, quantity,
       CASE WHEN quantity > 30 THEN 'The quantity is greater than 30'
            WHEN quantity = 30 THEN 'The quantity is 30'
            ELSE 'The quantity is under 30' END AS quantity_text,
       (price::DECIMAL(38, 2) * coalesce(quantity, 0))::DECIMAL(38, 2) AS amount
FROM order_details LEFT JOIN products USING (product_id)
