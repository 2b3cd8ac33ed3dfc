-- uses: clean_expenses, clean_inventory
SELECT date_id, year(date_id)::INT AS cal_year, month(date_id)::INT AS cal_month, day(date_id)::INT AS cal_day,
       dayname(date_id) AS weekday_name
FROM (SELECT transaction_ts::DATE AS date_id FROM clean_expenses UNION SELECT run_date FROM clean_inventory)
