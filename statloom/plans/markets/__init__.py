"""Reports that combine the GDP sources with each other and with the trading database."""
