"""The three batch stages (clean, explore, forecast), their settings, and the pipeline runner."""
