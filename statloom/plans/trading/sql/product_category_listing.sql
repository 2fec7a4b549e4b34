SELECT product_id, product_name,
       ['Drinks', 'Sauces', 'Sweets', 'Curds', 'Grain & Meal', 'Butcher''s Cuts', 'Greens',
        'Marée'][category_id] AS category_name,
       if(category_id = 1, 'Hot and cold', 'none') AS description
FROM products
WHERE category_id BETWEEN 1 AND 8
