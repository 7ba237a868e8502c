"""Models trained on stored trips: tariffs, durations, incidents, demand and outliers."""
