WITH searches(column_name, pattern, negated) AS (
    VALUES ('customer_name', 'a%', false), ('customer_name', '%a', false),
           ('customer_name', 'b%s', false), ('customer_name', '%or%', false),
           ('customer_name', 'a__%', false), ('customer_name', '_r%', false),
           ('customer_name', '[bsp]%', false), ('customer_name', '[a-f]%', false),
           ('customer_name', 'M%', true), ('city', 'L_nd__', false), ('city', '%L%', false),
           ('country', 'Sarnoth', false)
)
SELECT column_name, pattern, negated, customer_id, value
FROM (FROM customers UNPIVOT (value FOR column_name IN (customer_name, city, country)))
JOIN searches USING (column_name)
WHERE (translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       LIKE lower(pattern)) <> negated
