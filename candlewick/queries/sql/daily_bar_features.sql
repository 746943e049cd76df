SELECT ticker, place, date, price_change, volatility, day_of_week, month FROM ${windowed_bars}
