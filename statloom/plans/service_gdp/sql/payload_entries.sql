-- The first three levels under each answer's member, with the JSON type at each level.
WITH level_1 AS (
    SELECT payload_id, e.key AS key_1, e.value AS value, e.type AS type
    FROM payload_members, json_each(member) e
), level_2 AS (
    SELECT payload_id, key_1, e.key AS key_2, e.value AS value, e.type AS type
    FROM (FROM level_1 WHERE type = 'OBJECT') parent, json_each(parent.value) e
), level_3 AS (
    SELECT payload_id, key_1, key_2, e.key AS key_3, e.value AS value, e.type AS type
    FROM (FROM level_2 WHERE type = 'OBJECT') parent, json_each(parent.value) e
)
SELECT 1 AS depth, * FROM level_1
UNION ALL BY NAME SELECT 2 AS depth, * FROM level_2
UNION ALL BY NAME SELECT 3 AS depth, * FROM level_3
