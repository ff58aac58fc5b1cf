"""Named reports and jobs, each a function of a table folder or DataFrames."""
