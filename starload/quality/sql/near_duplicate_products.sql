-- DuckDB's levenshtein counts bytes, so each pair's code points are first mapped to single bytes.
-- uses: dim_product
WITH pairs AS (
    SELECT unit_price, one.product_name AS name_a, other.product_name AS name_b,
           regexp_extract_all(lower(one.product_name), '(?s).') AS a,
           regexp_extract_all(lower(other.product_name), '(?s).') AS b
    FROM dim_product AS one JOIN dim_product AS other USING (unit_price)
    WHERE one.product_name < other.product_name AND abs(length(one.product_name) - length(other.product_name)) <= 2
),
distances AS (
    SELECT unit_price, name_a, name_b, levenshtein(
               coalesce(array_to_string(list_transform(a, lambda c: chr(list_position(letters, c))), ''), ''),
               coalesce(array_to_string(list_transform(b, lambda c: chr(list_position(letters, c))), ''), '')
           )::INT AS edit_distance
    FROM (SELECT *, list_distinct(a || b) AS letters FROM pairs)
)
SELECT * FROM distances WHERE edit_distance <= 2
