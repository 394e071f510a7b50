"""Column functions: parsing of landed text, guarded arithmetic, bins and display text."""
