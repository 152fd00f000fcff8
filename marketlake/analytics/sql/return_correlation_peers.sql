-- uses: return_correlations
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS rank,
       peer, n_days, correlation
FROM return_correlations
QUALIFY rank <= 5
