-- Select-list items: at-bats, hits and home runs summed, nulls as 0.
coalesce(sum(ab), 0)::BIGINT AS ab, coalesce(sum(hits), 0)::BIGINT AS hits,
coalesce(sum(hr), 0)::BIGINT AS hr
