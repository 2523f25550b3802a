-- Pairs of patches that give one cell different values within a day.
WITH patches AS ({{ valid_patches }})
SELECT a.patch_id AS first_patch_id, b.patch_id AS second_patch_id, playerid, yearid, stat,
    a.new_value AS first_new_value, b.new_value AS second_new_value
FROM patches a JOIN patches b USING (playerid, yearid, stat)
WHERE (a.written_at, a.patch_id) < (b.written_at, b.patch_id)
    AND a.new_value IS DISTINCT FROM b.new_value
    AND epoch_us(b.written_at) - epoch_us(a.written_at) <= 86400000000
