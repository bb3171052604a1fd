"""Column functions: parsing raw text, masks and reproducible money sums."""
