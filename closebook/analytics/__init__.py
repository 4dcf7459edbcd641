"""Daily price analytics at the stock, market, index and sector level."""
