-- over: ind_sma
-- Envelope 2.5 % above and below the rounded 20-bar simple moving average, rounded from the exact product.
SELECT symbol, trade_date,
       CAST(round(CAST(value AS DECIMAL(20, 4)) * CAST(1.025 AS DECIMAL(6, 3)), 4) AS DOUBLE) AS upper, value AS middle,
       CAST(round(CAST(value AS DECIMAL(20, 4)) * CAST(0.975 AS DECIMAL(6, 3)), 4) AS DOUBLE) AS lower
FROM ind_sma
