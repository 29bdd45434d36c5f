-- uses: portfolio_view
SELECT * FROM portfolio_view WHERE portfolio = 'Safer Care'
