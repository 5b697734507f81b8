"""Models fitted to the sales fact table: sales prediction, imputation, effect estimation and regional clustering."""
