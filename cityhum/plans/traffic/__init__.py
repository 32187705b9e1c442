"""Traffic by vehicle class, hour and road."""
