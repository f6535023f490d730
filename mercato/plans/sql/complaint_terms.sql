SELECT term, count(*) AS reviews, CAST(sum(bad) AS BIGINT) AS bad_reviews, sum(bad) / count(*) AS bad_share,
       CASE WHEN overall > 0 THEN sum(bad) / count(*) / overall END AS lift
FROM (
  SELECT bad, overall, unnest(terms) AS term
  FROM (
    SELECT bad, terms, avg(bad) OVER () AS overall
    FROM (
      SELECT CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS bad,
             list_distinct(regexp_extract_all(lower(concat_ws(chr(10), review_comment_title, review_comment_message)), '[\pL\pM]+')) AS terms
      FROM silver_order_reviews WHERE review_score IS NOT NULL
    ) WHERE len(terms) > 0
  )
) GROUP BY term, overall
