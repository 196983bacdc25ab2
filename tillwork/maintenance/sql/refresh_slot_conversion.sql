-- The quotient is rounded in whole ten-thousandths, because decimal division gives a double.
SELECT product_id, slot_no, fresh AS conversion, fresh IS DISTINCT FROM stored AS changed
FROM (SELECT product_id, slot_no, conversion AS stored,
             CASE WHEN calls = 0 OR order_count = 0 THEN 0
                  ELSE sign(calls) * sign(order_count)
                       * ((2000000 * abs(order_count::BIGINT) + abs(calls)) // (2 * abs(calls::BIGINT))) END * 0.0001 AS fresh
      FROM slots)
