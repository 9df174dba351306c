SELECT * EXCLUDE (target) FROM merged_lists WHERE target = 'online'
