-- uses: gear_transmission_crosstab
SELECT gear, am, format('({}, {})', gear, am) AS label, n_cars
FROM (SELECT gear, unnest([0, 1])::BIGINT AS am, unnest([am_0, am_1]) AS n_cars
      FROM gear_transmission_crosstab)
