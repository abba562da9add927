"""Models fitted to the event log: classification, clustering, outlier detection and role mining."""
