"""DataFrame operators. They take and return DataFrames; the jobs handle input and output paths."""
