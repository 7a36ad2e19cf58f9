-- The product profile of each owner in `history`, over the vectors in `vals`.
SELECT *, if(sign = 0, 0, sign * exp(log_abs - max(log_abs) OVER (PARTITION BY owner))) AS scaled,
    if(abs(scaled) < 1e-300, 0, scaled) AS weight
FROM (
    SELECT owner, feature, count(*) AS n_factors, product(sign(x))::INT AS sign,
        if(bool_or(x = 0), NULL, fsum(ln(abs(nullif(x, 0) * rating)))) AS log_abs
    FROM history JOIN vals USING (item_id) GROUP BY owner, feature
)
