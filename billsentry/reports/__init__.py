"""Reports on alerts, vendors, spend, service periods and input quality."""
