CASE WHEN coalesce(hits, 0) = 0 THEN 0
     ELSE round_even((hits::FLOAT / nullif(ab, 0)::FLOAT)::DOUBLE * 1000, 0)::BIGINT / 1000
END
