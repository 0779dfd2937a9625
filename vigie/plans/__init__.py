"""Reports and analyses composed from the operators; each takes DataFrames and
returns a lazy DataFrame."""
