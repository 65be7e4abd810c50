-- One stored bar per (symbol, resolution, source, time), values unchanged.
SELECT symbol, time, open, high, low, close, volume, resolution, source, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, resolution, source, time
         ORDER BY ingest_ts DESC, volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC) AS rn FROM bars)
WHERE rn = 1
