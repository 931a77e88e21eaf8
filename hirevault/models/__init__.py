"""Statistical models that impute missing vacancy data and describe the job market."""
