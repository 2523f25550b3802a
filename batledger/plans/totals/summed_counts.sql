-- Select-list items: each count summed, null if it never was kept.
sum(COLUMNS(string_split('{{ count_columns }}', ', ')))::BIGINT
