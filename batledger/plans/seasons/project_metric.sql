-- Every season's OPS.
SELECT playerid, yearid, obp + slg AS ops FROM ({{ yearly_rates }})
