-- uses: folded_posts, folded_terms
WITH tokens AS (
    SELECT post_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT post_id, regexp_extract_all(
              text, '[\pL\pM\p{Nd}]+(?:''[\pL\pM\p{Nd}]+)*|[.,;:!?\n\r]') AS found
          FROM folded_posts)
), readings AS (
    SELECT post_id, kinds,
           coalesce(max(if('negation' IN kinds, place, 0)) OVER earlier
               > max(if(word SIMILAR TO '[.,;:!?\n\r]|but', place, 0)) OVER earlier, false) AS negated
    FROM tokens LEFT JOIN folded_terms USING (word)
    WINDOW earlier AS (PARTITION BY post_id ORDER BY place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT post_id, model, posted_at,
       count(*) FILTER (if(negated, 'negative', 'positive') IN kinds) AS n_positive,
       count(*) FILTER (if(negated, 'positive', 'negative') IN kinds) AS n_negative,
       n_positive - n_negative AS score,
       count(*) FILTER (NOT negated AND 'incident' IN kinds) > 0 AS incident
FROM folded_posts LEFT JOIN readings USING (post_id)
GROUP BY post_id, model, posted_at
