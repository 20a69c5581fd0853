WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages),
t AS (SELECT *, try(decode(value)) AS txt FROM m),
r AS (
  SELECT topic, "partition", "offset", key, value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN txt IS NULL OR NOT json_valid(txt)
                   OR regexp_matches(txt, '(^|[:,\[]\s*)-?(NaN|Infinity)\s*([,}\]]|$)') THEN 'not_json'
              WHEN json_type(txt::JSON) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
