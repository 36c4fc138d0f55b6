"""DataFrame transformations. Operators take DataFrames and column names, and perform no file I/O of their own."""
