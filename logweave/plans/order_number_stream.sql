-- Order numbers above 1000 from orders-basic, each record once.
-- {digits_from} / {digits_to}: every non-ASCII Unicode decimal digit and its ASCII digit.
WITH recs AS (
    SELECT DISTINCT "partition", "offset", "timestamp", key, value
    FROM topic_log WHERE topic = 'orders-basic'
), cut AS (
    SELECT *, decode(value) AS v,
           substr(decode(value), instr(decode(value), '-') + 1) AS order_number
    FROM recs
    WHERE value IS NOT NULL AND contains(decode(value), 'orderNumber-')
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(translate(order_number, '{digits_from}', '{digits_to}'), '[+-]?[0-9]+')
                   THEN TRY_CAST(translate(order_number, '{digits_from}', '{digits_to}') AS BIGINT) END AS n
    FROM cut
)
SELECT "partition", "offset", "timestamp", decode(key) AS key, order_number
FROM parsed WHERE n > 1000
