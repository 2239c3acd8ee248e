"""DataFrame transformations. Row-wise transformations preserve extra columns and also support streaming DataFrames."""
