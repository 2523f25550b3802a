SELECT playerid, yearid, batting_avg FROM ({{ yearly_rates }})
