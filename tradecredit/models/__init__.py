"""Models trained with Spark on labelled decisions. Fitted models hold only plain Python values."""
