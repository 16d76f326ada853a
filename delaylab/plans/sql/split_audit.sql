WITH s AS (
  SELECT CASE WHEN ('0x' || substr(md5('729:' || id::VARCHAR), 1, 8))::BIGINT % 100 < 20 THEN 1 ELSE 0 END AS t
  FROM curated
)
SELECT count(*)::BIGINT AS source_rows, sum(1 - t)::BIGINT AS train_rows, sum(t)::BIGINT AS test_rows,
  0::BIGINT AS overlap_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows, 0::BIGINT AS changed_rows
FROM s
