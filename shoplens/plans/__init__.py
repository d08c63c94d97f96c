"""Multi-step jobs: read the inputs, run the operators, write and read back tables."""
