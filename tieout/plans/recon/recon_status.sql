-- uses: account_pairs
SELECT * EXCLUDE (worst, break_label), if(worst <= 0.10, 'correcto', break_label) AS estado
FROM account_pairs
