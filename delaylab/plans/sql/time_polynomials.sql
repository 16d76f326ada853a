WITH h AS (
  SELECT id, floor(crs_dep_time / 100) + (crs_dep_time % 100) / 60.0 AS dh, floor(crs_arr_time / 100) + (crs_arr_time % 100) / 60.0 AS ah,
    ('0x' || substr(md5('729:' || id::VARCHAR), 1, 8))::BIGINT % 100 >= 20 AS is_train
  FROM cleaned
), s AS (SELECT avg(dh) md, stddev_pop(dh) sd, avg(ah) ma, stddev_pop(ah) sa FROM h WHERE is_train),
z AS (SELECT id, (dh - md) / sd AS zd, (ah - ma) / sa AS za FROM h CROSS JOIN s)
SELECT id, zd AS crs_dep_time_hours_1, zd^2 AS crs_dep_time_hours_2, zd^3 AS crs_dep_time_hours_3, zd^4 AS crs_dep_time_hours_4,
  zd^5 AS crs_dep_time_hours_5, zd^6 AS crs_dep_time_hours_6, za AS crs_arr_time_hours_1, za^2 AS crs_arr_time_hours_2,
  za^3 AS crs_arr_time_hours_3, za^4 AS crs_arr_time_hours_4, za^5 AS crs_arr_time_hours_5, za^6 AS crs_arr_time_hours_6
FROM z
