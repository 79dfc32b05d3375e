SELECT symbol, timeframe, ts, close, lo, hi, (close - lo) / if(hi = lo, 1, hi - lo) AS scaled FROM ${archive_closes}
