"""Business rules for trades, quotes, risk positions, point-of-sale receipts and compliance reviews."""
