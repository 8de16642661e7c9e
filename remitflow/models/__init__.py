"""Models that impute missing values in the reports and flag anomalies for auditors."""
