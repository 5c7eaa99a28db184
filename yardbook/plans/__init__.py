"""End-to-end export jobs: validate a request, build a dataset, write it and report."""
