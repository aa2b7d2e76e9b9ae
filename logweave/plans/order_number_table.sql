-- Latest orders-basic record per key, kept when it carries an order number above 1000.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM topic_log
              WHERE topic = 'orders-basic' AND key IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "timestamp" DESC,
                                                                "partition" DESC) rn FROM recs) WHERE rn = 1),
cut AS (SELECT *, substr(decode(value), instr(decode(value), '-') + 1) AS order_number FROM latest
        WHERE value IS NOT NULL AND contains(decode(value), 'orderNumber-')),
parsed AS (SELECT *, CASE WHEN regexp_full_match(translate(order_number, '{digits_from}', '{digits_to}'), '[+-]?[0-9]+')
                          THEN TRY_CAST(translate(order_number, '{digits_from}', '{digits_to}') AS BIGINT) END AS n
           FROM cut)
SELECT decode(key) AS key, order_number, "partition", "offset", "timestamp" FROM parsed WHERE n > 1000
