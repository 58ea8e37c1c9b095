-- Demo customers, one per row of customer.
-- Spark's hash of a bigint (Murmur3 x86_32, seed 42) is spelled out step by step below.
WITH ids AS (SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS id FROM customer),
hashed AS (
    SELECT id,
       CAST(id + 0 AS HUGEINT) AS a_x,
       a_x & 4294967295 AS a_lo,
       (a_x >> 32) & 4294967295 AS a_hi,
       (a_lo * 3432918353) & 4294967295 AS a_la,
       (((a_la << 15) | (a_la >> 17)) & 4294967295) AS a_lb,
       (a_lb * 461845907) & 4294967295 AS a_lc,
       xor(42, a_lc) AS a_ld,
       (((a_ld << 13) | (a_ld >> 19)) & 4294967295) AS a_le,
       (a_le * 5 + 3864292196) & 4294967295 AS a_lf,
       (a_hi * 3432918353) & 4294967295 AS a_ua,
       (((a_ua << 15) | (a_ua >> 17)) & 4294967295) AS a_ub,
       (a_ub * 461845907) & 4294967295 AS a_uc,
       xor(a_lf, a_uc) AS a_ud,
       (((a_ud << 13) | (a_ud >> 19)) & 4294967295) AS a_ue,
       (a_ue * 5 + 3864292196) & 4294967295 AS a_uf,
       xor(a_uf, 8) AS a_f0,
       xor(a_f0, a_f0 >> 16) AS a_f1,
       (a_f1 * 2246822507) & 4294967295 AS a_f2,
       xor(a_f2, a_f2 >> 13) AS a_f3,
       (a_f3 * 3266489909) & 4294967295 AS a_f4,
       xor(a_f4, a_f4 >> 16) AS a_f5,
       CASE WHEN a_f5 >= 2147483648 THEN a_f5 - 4294967296 ELSE a_f5 END AS a_h
    FROM ids
)
SELECT id AS customer_id, 'Customer_' || id AS name, 'customer' || id || '@example.com' AS email,
       (['Enterprise', 'Mid-Market', 'SMB', 'Startup'])[id % 4 + 1] AS segment,
       (['US-West', 'US-East', 'EMEA', 'APAC', 'LATAM'])[id % 5 + 1] AS region,
       DATE '2023-01-01' + CAST(abs(a_h) % 730 AS INTEGER) AS created_date
FROM hashed
