SELECT branch_id,
       sum(if(weekday_name = 'Monday', amount_spent, 0)) AS monday,
       sum(if(weekday_name = 'Tuesday', amount_spent, 0)) AS tuesday,
       sum(if(weekday_name = 'Wednesday', amount_spent, 0)) AS wednesday,
       sum(if(weekday_name = 'Thursday', amount_spent, 0)) AS thursday,
       sum(if(weekday_name = 'Friday', amount_spent, 0)) AS friday,
       sum(if(weekday_name = 'Saturday', amount_spent, 0)) AS saturday,
       sum(if(weekday_name = 'Sunday', amount_spent, 0)) AS sunday,
       sum(if(weekday_name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'), 0, amount_spent))
           AS unmatched
FROM stored_expense_facts LEFT JOIN stored_dates USING (date_id)
GROUP BY branch_id
