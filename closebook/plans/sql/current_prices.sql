SELECT * FROM $current_by_series WHERE series = 'EQ'
