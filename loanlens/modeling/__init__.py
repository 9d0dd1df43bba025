"""Loan default model: feature engineering, training, scoring, explainability and monitoring."""
