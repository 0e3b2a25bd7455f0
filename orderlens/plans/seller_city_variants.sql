-- Seller city spellings grouped by folded name without a state suffix, per upper-cased state.
SELECT trim(regexp_replace(trim(regexp_replace(strip_accents(lower(seller_city)), '\s+', ' ', 'g')), '\s*/\s*[a-z]{2}$', '')) AS folded_city,
       upper(seller_state) AS state,
       CAST(count(DISTINCT seller_city) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS sellers
FROM shop_sellers WHERE seller_city IS NOT NULL GROUP BY 1, 2
