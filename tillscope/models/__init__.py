"""Review sentiment, customer and product models, trained and scored on Spark."""
