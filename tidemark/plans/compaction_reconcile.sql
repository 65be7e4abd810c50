-- Rows read, kept and removed per compacted bar table (resolution and feed);
-- one row is kept per (symbol, resolution, source, time).
SELECT resolution, source, SUM(n) AS rows_in, COUNT(*) AS rows_kept, SUM(n) - COUNT(*) AS rows_removed
FROM (SELECT symbol, resolution, source, time, COUNT(*) AS n FROM bars GROUP BY symbol, resolution, source, time)
GROUP BY resolution, source
