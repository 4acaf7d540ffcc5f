"""Analytics on the store: duplicate incident detection, hotspots, predictions and label harmonization."""
