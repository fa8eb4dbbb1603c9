WITH quartiles AS (
    SELECT
        *,
        quantile_cont(ln(amount), 0.25) OVER (PARTITION BY currency) AS q1,
        quantile_cont(ln(amount), 0.75) OVER (PARTITION BY currency) AS q3
    FROM order_documents
    WHERE isfinite(amount) AND amount > 0
)
SELECT
    doc_id, currency, amount,
    exp(q1 - 3 * (q3 - q1)) AS lower_fence, exp(q3 + 3 * (q3 - q1)) AS upper_fence
FROM quartiles
WHERE q1 < q3 AND amount NOT BETWEEN lower_fence AND upper_fence
