"""DataFrame operators: cleaning, weather joins, encoders, transforms, reports, statistics, models."""
