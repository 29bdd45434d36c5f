SELECT row_seq, replace(why_important, chr(10), '<br>') AS note FROM portfolio_exports
