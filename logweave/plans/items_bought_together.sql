-- Pairs of items that share an order, with the lift over chance.
WITH orders AS (
  SELECT DISTINCT 'web' AS channel, CAST(orderid AS VARCHAR) AS id, list_sort(list_distinct(items)) AS items FROM web_orders
  UNION ALL SELECT DISTINCT 'app', CAST(id AS VARCHAR), list_sort(list_distinct(items)) FROM app_orders
), held AS (SELECT channel, id, unnest(items) AS item FROM orders WHERE len(items) > 0),
single AS (SELECT item, count(*) AS n FROM held GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders,
       CAST(count(*) * (SELECT count(*) FROM (SELECT DISTINCT channel, id FROM held)) AS DOUBLE) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.channel = b.channel AND a.id = b.id AND a.item < b.item
JOIN single x ON x.item = a.item JOIN single y ON y.item = b.item
GROUP BY 1, 2
