"""Machine learning operators: tree models, clustering and linear diagnostics."""
