-- over: symbol_list
-- Symbols in the IDX30 basket, ordered by symbol.
SELECT symbol, market_id, sector FROM symbol_list WHERE list_contains(baskets, 'IDX30') ORDER BY symbol
