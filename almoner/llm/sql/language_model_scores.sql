WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), grams AS (
    SELECT *, lag(word) OVER in_order AS previous, lag(word, 2) OVER in_order AS earlier
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc_id, word) AS one,
        CASE WHEN place > 1 THEN count(*) OVER (PARTITION BY previous, word)
            - count(*) OVER (PARTITION BY doc_id, previous, word) END AS two,
        CASE WHEN place > 2 THEN count(*) OVER (PARTITION BY earlier, previous, word)
            - count(*) OVER (PARTITION BY doc_id, earlier, previous, word) END AS three
    FROM grams
), scored AS (
    SELECT doc_id, one = 0 AS is_unknown,
        coalesce(two = 0, false)::INT + coalesce(three = 0, false)::INT AS backoffs,
        CASE WHEN three > 0 THEN three / lag(two) OVER in_order
            WHEN two > 0 THEN two / lag(one) OVER in_order
            ELSE (one + 1) / (total + 1) END AS frequency
    FROM elsewhere WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), summed AS (
    SELECT doc_id, count(frequency) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
        count(*) FILTER (is_unknown) AS n_unknown,
        coalesce(sum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score
    FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id
)
SELECT *, pow(10, -log10_score / nullif(n_words, 0)) AS perplexity FROM summed
