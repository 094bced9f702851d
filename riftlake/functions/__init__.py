"""Column functions over nested documents and scalar values, built from Spark expressions."""
