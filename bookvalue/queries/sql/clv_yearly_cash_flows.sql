SELECT customer_id, year_no,
    pow(s, year_no) AS retained_probability,
    m * pow(s, year_no) / pow(1.1, year_no) AS discounted_cash_flow,
    sum(m * pow(s, year_no) / pow(1.1, year_no))
        OVER (PARTITION BY customer_id ORDER BY year_no) AS cumulative_value
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS year_no FROM {_book})
