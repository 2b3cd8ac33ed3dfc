-- uses: clean_expenses, dim_time
SELECT *, 'stored' AS added_by FROM stored_dates
UNION ALL
SELECT *, if(date_id IN (SELECT transaction_ts::DATE FROM clean_expenses), 'expense', 'inventory')
FROM dim_time ANTI JOIN stored_dates USING (date_id)
