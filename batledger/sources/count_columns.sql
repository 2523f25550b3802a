games, ab, runs, hits, doubles, triples, hr, rbi, sb, cs, bb, so, ibb, hbp, sh, sf, gidp
