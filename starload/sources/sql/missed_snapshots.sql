WITH deliveries AS (SELECT DISTINCT branch_id, run_date FROM inventory_rows),
missed AS (
    SELECT branch_id, run_date
    FROM (SELECT branch_id, min(run_date) AS opened FROM deliveries GROUP BY ALL)
    JOIN (SELECT DISTINCT run_date FROM deliveries) ON run_date > opened
    EXCEPT FROM deliveries
)
SELECT missed.branch_id, min(missed.run_date) AS first_missed, max(missed.run_date) AS last_missed,
       count(*) AS runs_missed, deliveries.run_date AS resumed_on
FROM missed ASOF LEFT JOIN deliveries ON missed.branch_id = deliveries.branch_id AND missed.run_date < deliveries.run_date
GROUP BY ALL
