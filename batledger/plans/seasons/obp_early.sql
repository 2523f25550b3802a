SELECT playerid, yearid, (hits::BIGINT + bb + hbp) / nullif(ab::BIGINT + bb + hbp, 0) AS obp
FROM ({{ filter_early_era }})
