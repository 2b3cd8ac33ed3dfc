SELECT branch_id, date_id, list_reduce(list(n), lambda a, b: gcd(a, b)) AS times_loaded, sum(n)::BIGINT AS n_facts,
       count(*) AS n_distinct_facts, sum(spent) AS total_spent,
       sum(spent) * (1 - 1 / list_reduce(list(n), lambda a, b: gcd(a, b))) AS excess_spent
FROM (
    SELECT branch_id, date_id, count(*) AS n, sum(amount_spent) AS spent
    FROM stored_expense_facts
    GROUP BY branch_id, date_id, expense_type_id, amount_spent
)
GROUP BY branch_id, date_id
HAVING times_loaded > 1
