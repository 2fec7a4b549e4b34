SELECT row_no, variable, name, CASE WHEN isfinite(content) THEN content END AS value
FROM (SELECT row_no, name, COLUMNS(* EXCLUDE (row_no, name))::DOUBLE FROM car_specs)
UNPIVOT INCLUDE NULLS (content FOR variable IN (COLUMNS(* EXCLUDE (row_no, name))))
