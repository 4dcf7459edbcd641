SELECT run_date, index_name, pos, symbol FROM $member_entries WHERE is_last
