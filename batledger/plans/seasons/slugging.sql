SELECT playerid, yearid, slg FROM ({{ yearly_rates }})
