"""Column functions: text cleaning, points, payload fields and dates."""
