"""Reports on data quality, staffing, traffic, wait times, agents and call locations."""
