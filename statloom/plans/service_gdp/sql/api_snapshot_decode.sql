-- uses: payload_members, payload_entries
WITH misshapen AS (
    SELECT payload_id
    FROM payload_entries JOIN payload_members USING (payload_id)
    WHERE CASE WHEN depth = 1 OR (depth = 2 AND endpoint = 'values') THEN type <> 'OBJECT'
               WHEN endpoint = 'values' THEN NOT regexp_full_match(key_3, '\d{4}')
                   OR type NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
               ELSE depth = 2 AND key_2 = 'label' AND type NOT IN ('VARCHAR', 'NULL') END
)
SELECT payload_id, endpoint,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN body IS NULL THEN 'not_string'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(member) IS DISTINCT FROM 'OBJECT'
              OR payload_id IN (FROM misshapen) THEN 'wrong_shape'
            ELSE 'ok' END AS status,
       body
FROM payload_members
