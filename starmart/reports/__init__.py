"""Business reports. Each takes the path to a warehouse or to a plain directory of its tables."""
