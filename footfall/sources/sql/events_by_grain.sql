-- Every event once for its day and once for its month.
SELECT *, unnest(['day', 'month']) AS grain, unnest([event_date, event_month]) AS period
FROM {{events}}
