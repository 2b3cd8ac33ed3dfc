-- uses: monthly_totals
SELECT branch_id, m.month_start, m.total_spent,
       sum(if(other.month_start = m.month_start - INTERVAL 1 MONTH, other.total_spent, 0)) AS previous_month_spent,
       sum(if(other.month_start = m.month_start - INTERVAL 12 MONTH, other.total_spent, 0)) AS previous_year_spent,
       m.total_spent / nullif(previous_month_spent, 0) AS month_ratio,
       sum(other.total_spent) FILTER (other.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start)
           AS year_to_date
FROM monthly_totals AS m JOIN monthly_totals AS other USING (branch_id)
GROUP BY branch_id, m.month_start, m.total_spent
