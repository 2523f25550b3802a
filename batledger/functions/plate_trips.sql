ab::BIGINT + bb + hbp + CASE WHEN yearid >= 1954 THEN sf ELSE 0 END
