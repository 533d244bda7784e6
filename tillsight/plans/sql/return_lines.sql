SELECT * FROM {usable_lines} WHERE is_return = 1
