-- The stored seasons after all patches.
WITH patches AS ({{ valid_patches }})
{{ patched_seasons }}
