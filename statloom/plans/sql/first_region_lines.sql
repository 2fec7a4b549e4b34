-- The code and region on the first line of each name.
SELECT name AS country, nullif(alpha_3, '') AS code, nullif(region, '') AS region
FROM country_regions
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1
