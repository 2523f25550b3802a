hits::BIGINT + bb + hbp
