-- Select-list items: the three rates of one record.
hits / nullif(ab, 0) AS batting_avg,
((hits::BIGINT - doubles - triples - hr) + 2::BIGINT * doubles + 3::BIGINT * triples + 4::BIGINT * hr)
    / nullif(ab, 0) AS slg,
({{ times_on_base }}) / nullif({{ plate_trips }}, 0) AS obp
