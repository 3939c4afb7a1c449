"""Models that replace the fixed rules: fill and NRx imputation, forecasting, and data-driven segmentation."""
