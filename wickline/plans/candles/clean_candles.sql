SELECT path, ts, seq, o AS open, h AS high, l AS low, c AS close
FROM ${raw_lines} WHERE path LIKE '%.csv' AND NOT contains(path, 'merged') AND priced AND ts IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY path, ts)
