"""Column functions: display formats for money, quantities, dates and labels."""
