SELECT * FROM $stage_prices WHERE series = 'EQ'
