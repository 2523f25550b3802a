rtrim(rtrim(printf('%.3f', {{ printed_average }}), '0'), '.')
