-- uses: stock_panel
SELECT * FROM stock_panel
