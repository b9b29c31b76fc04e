SELECT last_day(DATE '2023-01-01' + to_months(step::INTEGER)) AS as_of_date FROM range(18) t (step)
