WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM order_messages),
t AS (SELECT *, try(decode(value)) AS txt FROM m),
j AS (
  SELECT topic, "partition", "offset",
         CASE WHEN txt IS NOT NULL AND json_valid(txt)
                   AND NOT regexp_matches(txt, '(^|[:,\[]\s*)-?(NaN|Infinity)\s*([,}\]]|$)')
                   AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS v
  FROM t),
f AS (
  SELECT topic, "partition", "offset",
         CASE WHEN v IS NULL THEN ['not_object']
              ELSE list_filter([
                CASE WHEN coalesce(json_type(v, '$.event_type'), '') <> 'VARCHAR' THEN 'event_type' END,
                CASE WHEN coalesce(json_type(v, '$.order'), '') <> 'OBJECT' THEN 'order' END,
                CASE WHEN coalesce(json_type(v, '$.timestamp'), '') <> 'VARCHAR' THEN 'timestamp' END],
                lambda x: x IS NOT NULL) END AS failures
  FROM j)
SELECT topic, "partition", "offset", len(failures) = 0 AS ok, CAST(failures AS VARCHAR[]) AS failures FROM f
