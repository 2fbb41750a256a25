SELECT id,
  CASE
    WHEN (bathrooms_text IS NULL OR regexp_full_match(bathrooms_text, '\s*')) THEN 1.5
    ELSE coalesce(TRY_CAST(nullif(regexp_extract(bathrooms_text, '[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE), 0.0)
       * CASE WHEN contains(bathrooms_text, 'shared') THEN 1.0
              WHEN contains(bathrooms_text, 'private') THEN 2.0 ELSE 1.5 END
  END AS bathrooms_text_score
FROM listings
