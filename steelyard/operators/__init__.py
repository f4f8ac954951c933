"""DataFrame operators of the book: each takes DataFrames and returns DataFrames."""
