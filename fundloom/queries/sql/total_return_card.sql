SELECT filter_id, ticker, total_return FROM dashboard_cards
