WITH texts AS (
    SELECT CASE WHEN review_score IN (1, 2) THEN 'low' WHEN review_score = 3 THEN 'mid'
                WHEN review_score IN (4, 5) THEN 'high' END AS score_band,
           list_distinct(regexp_extract_all(strip_accents(lower(review_comment_message)), '[\p{L}\p{Nd}]+')) AS terms
    FROM (SELECT DISTINCT * FROM shop_order_reviews)
    WHERE review_comment_message IS NOT NULL
), counts AS (
    SELECT score_band, term, count(*) AS messages
    FROM (SELECT score_band, unnest(terms) AS term FROM texts WHERE score_band IS NOT NULL)
    WHERE term NOT IN ('a', 'ao', 'as', 'com', 'da', 'das', 'de', 'do', 'dos', 'e', 'em', 'eu', 'foi', 'na', 'nas',
                       'no', 'nos', 'o', 'os', 'ou', 'para', 'por', 'que', 'se', 'um', 'uma')
    GROUP BY ALL
)
SELECT score_band, row_number() OVER (PARTITION BY score_band ORDER BY messages DESC, term) AS term_rank, term, messages
FROM counts QUALIFY term_rank <= 10
