SELECT playerid, yearid, (hits::BIGINT + bb + hbp) / nullif(ab::BIGINT + bb + hbp + sf, 0) AS obp
FROM ({{ filter_modern_era }})
