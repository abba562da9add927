SELECT * FROM scores_by_lookback WHERE lookback = 14
