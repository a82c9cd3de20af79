"""Model training, persistence and scoring (MLlib and per-agent series models)."""
