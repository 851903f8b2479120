-- The column customers_affected if it is one to nine digits, else 0.
CASE WHEN regexp_full_match(customers_affected, '[0-9]{1,9}') THEN customers_affected::BIGINT ELSE 0 END
