SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest(['Base Rev', 'FTP', 'Allocated', 'PD Impact', 'Retention (5yr)', 'Final CLV']) AS step,
    unnest([coalesce(mean, 0) FOR mean IN means]) AS amount
FROM (
    SELECT [avg(coalesce(base_revenue, 0)), -avg(coalesce(ftp_cost, 0)), -avg(coalesce(allocated_cost, 0)),
        avg(margin - net), avg(clv - margin), avg(clv)] AS means
    FROM {_shown_book}
)
