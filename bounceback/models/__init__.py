"""Model fitting on a feature table: data splitting, encoding, training, model selection and statistics."""
