-- The reloaded seasons whose counts no longer give the rates stored before.
SELECT playerid, yearid, kept.playerid IS NULL AS is_new,
    kept.batting_avg AS kept_batting_avg, kept.slg AS kept_slg, kept.obp AS kept_obp,
    fresh.batting_avg AS fresh_batting_avg, fresh.slg AS fresh_slg, fresh.obp AS fresh_obp
FROM (SELECT playerid, yearid, {{ row_rates }} FROM ({{ last_delivered_seasons }})) fresh
LEFT JOIN ({{ yearly_rates }}) kept USING (playerid, yearid)
WHERE kept.batting_avg IS DISTINCT FROM fresh.batting_avg
    OR kept.slg IS DISTINCT FROM fresh.slg OR kept.obp IS DISTINCT FROM fresh.obp
