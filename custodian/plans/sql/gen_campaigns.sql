-- Demo campaigns, one per row of part.
-- Spark's hash of a bigint (Murmur3 x86_32, seed 42) is spelled out step by step below.
WITH ids AS (SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS id FROM part),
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
       CASE WHEN b_f5 >= 2147483648 THEN b_f5 - 4294967296 ELSE b_f5 END AS b_h,
       CAST(id + 200 AS HUGEINT) AS c_x,
       c_x & 4294967295 AS c_lo,
       (c_x >> 32) & 4294967295 AS c_hi,
       (c_lo * 3432918353) & 4294967295 AS c_la,
       (((c_la << 15) | (c_la >> 17)) & 4294967295) AS c_lb,
       (c_lb * 461845907) & 4294967295 AS c_lc,
       xor(42, c_lc) AS c_ld,
       (((c_ld << 13) | (c_ld >> 19)) & 4294967295) AS c_le,
       (c_le * 5 + 3864292196) & 4294967295 AS c_lf,
       (c_hi * 3432918353) & 4294967295 AS c_ua,
       (((c_ua << 15) | (c_ua >> 17)) & 4294967295) AS c_ub,
       (c_ub * 461845907) & 4294967295 AS c_uc,
       xor(c_lf, c_uc) AS c_ud,
       (((c_ud << 13) | (c_ud >> 19)) & 4294967295) AS c_ue,
       (c_ue * 5 + 3864292196) & 4294967295 AS c_uf,
       xor(c_uf, 8) AS c_f0,
       xor(c_f0, c_f0 >> 16) AS c_f1,
       (c_f1 * 2246822507) & 4294967295 AS c_f2,
       xor(c_f2, c_f2 >> 13) AS c_f3,
       (c_f3 * 3266489909) & 4294967295 AS c_f4,
       xor(c_f4, c_f4 >> 16) AS c_f5,
       CASE WHEN c_f5 >= 2147483648 THEN c_f5 - 4294967296 ELSE c_f5 END AS c_h
    FROM ids
)
SELECT id AS campaign_id, 'Campaign_' || id AS name,
       (['Email', 'Paid Search', 'Social Media', 'Webinar'])[id % 4 + 1] AS channel,
       1000 + CAST(abs(a_h) % 49000 AS INTEGER) AS spend,
       DATE '2024-01-01' + CAST(abs(b_h) % 365 AS INTEGER) AS start_date,
       DATE '2024-01-01' + (CAST(abs(b_h) % 365 AS INTEGER) + 14 + CAST(abs(c_h) % 60 AS INTEGER)) AS end_date,
       CASE WHEN id % 3 = 0 THEN 'completed' ELSE 'active' END AS status
FROM hashed
