"""Reading and writing tables, CSV staging and dataset loaders."""
