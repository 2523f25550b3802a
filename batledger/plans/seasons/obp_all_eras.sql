{{ obp_modern }}
UNION ALL
{{ obp_early }}
