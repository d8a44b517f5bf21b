"""Models that impute missing values in the ingested data: departments, prices, labels and styles."""
