-- Zoning without a lookback limit.
WITH staged AS {staged_history}
SELECT * FROM {zones_of_staged}
