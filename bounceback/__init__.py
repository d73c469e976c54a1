"""Hospital readmission analytics on Spark: from warehouse tables to features, models and reports."""
