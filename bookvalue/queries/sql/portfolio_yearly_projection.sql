SELECT year_no,
    coalesce(avg(margin * pow(survival_probability, year_no) / pow(1.1, year_no)), 0) AS avg_contribution,
    coalesce(sum(margin * pow(survival_probability, year_no) / pow(1.1, year_no)), 0) AS total_contribution
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS year_no) LEFT JOIN {_shown_book} ON true
GROUP BY year_no
