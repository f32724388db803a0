"""Feature encoding, binary random forest classification and hyperparameter tuning."""
