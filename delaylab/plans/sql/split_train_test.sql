SELECT id,
  CASE WHEN ('0x' || substr(md5('729:' || id::VARCHAR), 1, 8))::BIGINT % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM curated
