-- uses: stock_levels
WITH valued AS (
    SELECT product_id, sum(stock_level)::BIGINT AS total_units, total_units * round(price * 100)::BIGINT AS value_cents
    FROM stock_levels
    WHERE is_current
    GROUP BY product_id, price
    HAVING value_cents > 0
)
SELECT *, row_number() OVER ranking AS value_rank, sum(value_cents) OVER ranking / sum(value_cents) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(value_cents) OVER ranking - value_cents) < 80 * sum(value_cents) OVER () THEN 'A'
            WHEN 100 * (sum(value_cents) OVER ranking - value_cents) < 95 * sum(value_cents) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM valued
WINDOW ranking AS (ORDER BY value_cents DESC, product_id)
