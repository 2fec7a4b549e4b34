SELECT DISTINCT post_id, model, posted_at, replace(lower(text), '’', '''') AS text FROM car_posts
