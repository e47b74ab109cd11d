"""DataFrame-to-DataFrame operators over landed lines, panels and forecasts."""
