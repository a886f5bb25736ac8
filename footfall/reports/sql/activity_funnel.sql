-- Follows every view on its own, always taking the earliest next step.
WITH attempts AS (
    SELECT distinct_id, date_trunc('month', viewed)::DATE AS event_month, viewed + INTERVAL 24 HOUR AS deadline,
           unnest([1, 2, 3, 4]) AS step,
           unnest(['listing_view', 'cart_add', 'checkout_start', 'order_placed']) AS event,
           unnest([viewed, added, started, placed]) AS reached
    FROM (SELECT distinct_id, event_time AS viewed FROM event_data WHERE event = 'listing_view')
    ASOF LEFT JOIN (SELECT distinct_id AS adder, event_time AS added FROM event_data WHERE event = 'cart_add')
        ON distinct_id = adder AND viewed < added
    ASOF LEFT JOIN (SELECT distinct_id AS starter, event_time AS started FROM event_data WHERE event = 'checkout_start')
        ON distinct_id = starter AND added < started
    ASOF LEFT JOIN (SELECT distinct_id AS buyer, event_time AS placed FROM event_data WHERE event = 'order_placed')
        ON distinct_id = buyer AND started < placed
)
SELECT event_month, step, event, count(DISTINCT distinct_id) FILTER (reached <= deadline) AS users,
       users / count(DISTINCT distinct_id) AS conversion
FROM attempts
GROUP BY event_month, step, event
