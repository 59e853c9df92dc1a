"""Models fitted with Spark: level difficulty and player skill, win probability, churn risk."""
