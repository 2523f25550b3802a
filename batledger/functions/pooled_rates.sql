-- Select-list items: the three rates of a group, each over the records with all its operands.
sum(hits) FILTER (ab IS NOT NULL) / nullif(sum(ab) FILTER (hits IS NOT NULL), 0) AS batting_avg,
sum({{ total_bases }}) FILTER (ab IS NOT NULL)
    / nullif(sum(ab) FILTER (({{ total_bases }}) IS NOT NULL), 0) AS slg,
sum({{ times_on_base }}) FILTER (({{ plate_trips }}) IS NOT NULL)
    / nullif(sum({{ plate_trips }}) FILTER (({{ times_on_base }}) IS NOT NULL), 0) AS obp
