-- Website and app orders in one shape, tagged with their channel.
SELECT orderid, name, items, cost, ordertime, 'WEBSITE' AS purchase_method FROM web_orders
UNION ALL
SELECT CAST(id AS VARCHAR), name, items, price, make_timestamp(ordertime * 1000), 'APP' FROM app_orders
