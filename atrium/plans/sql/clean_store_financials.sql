SELECT DISTINCT * FROM store_financials
