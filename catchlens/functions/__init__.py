"""Column-level functions: colour classes, labels and WKT geometry."""
