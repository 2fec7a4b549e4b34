"""Trip analytics: weather at start time and pickup hotspots."""
