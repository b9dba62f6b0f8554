WITH staged AS {staged_snapshots}
SELECT * FROM {velocity_of_staged}
