"""Read and validate source data from publishers: zipped trip files and station documents."""
