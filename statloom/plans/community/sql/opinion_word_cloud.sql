-- uses: folded_posts, folded_terms, post_opinion_scores
WITH words AS (
    SELECT s.model, if(score > 0, 'positive', 'negative') AS opinion,
           unnest(regexp_extract_all(text, '[\pL\pM\p{Nd}]+(?:''[\pL\pM\p{Nd}]+)*')) AS word
    FROM post_opinion_scores s JOIN folded_posts USING (post_id)
    WHERE score <> 0 AND s.model IS NOT NULL
), counts AS (
    SELECT model, opinion, word, count(*) AS n
    FROM words ANTI JOIN (FROM folded_terms WHERE kinds && ['stop', 'negation']) USING (word)
    GROUP BY ALL
)
SELECT model, opinion, row_number() OVER cloud AS rank, word, n, n / max(n) OVER cloud AS weight
FROM counts
WINDOW cloud AS (PARTITION BY model, opinion ORDER BY n DESC, word)
QUALIFY rank <= 50
