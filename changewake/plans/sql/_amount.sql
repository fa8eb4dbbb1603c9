try_cast(regexp_extract(
    amount_text,
    '^[[:space:]]*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))|(?i:nan))[[:space:]]*$',
    1
) AS DOUBLE) AS amount,
coalesce(amount >= 1000 OR isnan(amount), false) AS is_high_value
