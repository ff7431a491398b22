SELECT filter_id, ticker, cagr FROM dashboard_cards
