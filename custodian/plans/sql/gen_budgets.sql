-- Demo budgets, two per row of region; spent is allocated x (40 + H) / 100 to the cent.
-- Spark's hash of a bigint (Murmur3 x86_32, seed 42) is spelled out step by step below.
WITH ids AS (SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS id FROM region, (VALUES (0), (1)) copies(c)),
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
       CASE WHEN a_f5 >= 2147483648 THEN a_f5 - 4294967296 ELSE a_f5 END AS a_h,
       CAST(id + 100 AS HUGEINT) AS b_x,
       b_x & 4294967295 AS b_lo,
       (b_x >> 32) & 4294967295 AS b_hi,
       (b_lo * 3432918353) & 4294967295 AS b_la,
       (((b_la << 15) | (b_la >> 17)) & 4294967295) AS b_lb,
       (b_lb * 461845907) & 4294967295 AS b_lc,
       xor(42, b_lc) AS b_ld,
       (((b_ld << 13) | (b_ld >> 19)) & 4294967295) AS b_le,
       (b_le * 5 + 3864292196) & 4294967295 AS b_lf,
       (b_hi * 3432918353) & 4294967295 AS b_ua,
       (((b_ua << 15) | (b_ua >> 17)) & 4294967295) AS b_ub,
       (b_ub * 461845907) & 4294967295 AS b_uc,
       xor(b_lf, b_uc) AS b_ud,
       (((b_ud << 13) | (b_ud >> 19)) & 4294967295) AS b_ue,
       (b_ue * 5 + 3864292196) & 4294967295 AS b_uf,
       xor(b_uf, 8) AS b_f0,
       xor(b_f0, b_f0 >> 16) AS b_f1,
       (b_f1 * 2246822507) & 4294967295 AS b_f2,
       xor(b_f2, b_f2 >> 13) AS b_f3,
       (b_f3 * 3266489909) & 4294967295 AS b_f4,
       xor(b_f4, b_f4 >> 16) AS b_f5,
       CASE WHEN b_f5 >= 2147483648 THEN b_f5 - 4294967296 ELSE b_f5 END AS b_h
    FROM ids
)
SELECT id AS budget_id, (['Engineering', 'Sales', 'Marketing', 'Finance', 'HR'])[id % 5 + 1] AS department,
       CASE WHEN id < 5 THEN 'FY2024' ELSE 'FY2025' END AS fiscal_year,
       100000 + CAST(abs(a_h) % 900000 AS INTEGER) AS allocated,
       CAST(((100000 + CAST(abs(a_h) % 900000 AS INTEGER)) * (40 + CAST(abs(b_h) % 55 AS INTEGER))) // 100 || '.' ||
            lpad(CAST(((100000 + CAST(abs(a_h) % 900000 AS INTEGER)) * (40 + CAST(abs(b_h) % 55 AS INTEGER))) % 100 AS VARCHAR), 2, '0')
            AS DECIMAL(14, 2)) AS spent
FROM hashed
