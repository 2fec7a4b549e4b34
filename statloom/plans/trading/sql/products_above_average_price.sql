SELECT * FROM products
WHERE price::DECIMAL(38, 2) * (SELECT count(price) FROM products)
    > (SELECT sum(price) FROM products)
