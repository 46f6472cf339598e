-- The mean is rounded in whole millionths, half away from zero.
SELECT sum(l_quantity)::DECIMAL(22, 2) AS sum_quantity,
    ((sign(sum(l_discount)) * ((abs(sum(l_discount) * 2000000)::HUGEINT + count(l_discount))
        // nullif(2 * count(l_discount), 0)))::DECIMAL(22, 0) * 0.000001)::DECIMAL(16, 6) AS avg_discount
FROM $table GROUP BY l_suppkey
