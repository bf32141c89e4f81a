"""Models that impute missing catalog values and segment actors."""
