"""Statistical models for trend estimation, forecasting, imputation, reconciliation and area clustering."""
