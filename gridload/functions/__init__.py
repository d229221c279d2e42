"""Column functions: text cleaning, periods, measure coercion, drug labels."""
