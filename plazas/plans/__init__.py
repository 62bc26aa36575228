"""The jobs: the course offer, the guaranteed roster, their reports and
audits, and the file-to-file run. Each stage is a function from DataFrames
to a DataFrame, so stages can be inspected, tested and reused alone."""
