-- Every raw inventory row beside its stripped name and its numbers, null where unreadable.
SELECT * EXCLUDE (numbers),
       regexp_replace(description, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS product_name,
       CASE WHEN isfinite(numbers[1]) THEN numbers[1] END AS price,
       CASE WHEN abs(numbers[2]) < 2 ** 63 THEN trunc(numbers[2])::BIGINT END AS quantity
FROM (
    SELECT *, list_transform([unit_cost, qty_out_stock], lambda cell: try_cast(
               regexp_extract(cell, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE
           )) AS numbers
    FROM inventory_rows
)
