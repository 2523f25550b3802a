hits::BIGINT + doubles + 2::BIGINT * triples + 3::BIGINT * hr
