"""Column expressions shared by the indicators: money, ratios, dates and text."""
