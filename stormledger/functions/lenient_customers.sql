-- The column impactedcustomers as a decimal number truncated toward zero, else 0.
coalesce(
    CASE WHEN regexp_full_match(impactedcustomers, ' *[+-]?[0-9]+ *') THEN try_cast(impactedcustomers AS BIGINT)
         WHEN regexp_full_match(impactedcustomers, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(trunc(try_cast(impactedcustomers AS DOUBLE)) AS BIGINT) END,
    0)
